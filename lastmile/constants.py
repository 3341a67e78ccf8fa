"""Domain constants.  Every job takes these as parameter defaults."""

# City centre, also the position of the central depot (degrees).
CENTRE_LAT = 30.0444
CENTRE_LON = 31.2357
CENTRAL_DEPOT_ID = "DEP-01"

# Valid delivery coordinates, bounds inclusive.
VALID_LAT_MIN, VALID_LAT_MAX = 29.5, 30.5
VALID_LON_MIN, VALID_LON_MAX = 31.0, 31.8

# Box of the road extract (south, west, north, east), bounds inclusive.
ROAD_BOX_SOUTH, ROAD_BOX_WEST, ROAD_BOX_NORTH, ROAD_BOX_EAST = 29.9, 31.1, 30.2, 31.5

# Road classes a delivery road belongs to (substring match on the highway tag).
DELIVERY_ROAD_CLASSES = ("motorway", "trunk", "primary", "secondary", "residential", "service")

# Default speed (km/h) by road class when the maxspeed tag gives none; others get 30.
CLASS_SPEED_KMH = {"motorway": 100, "trunk": 80, "primary": 60, "secondary": 50}
OTHER_CLASS_SPEED_KMH = 30
MPH_TO_KMH = 1.609

# Order validation values.
PRIORITIES = ("high", "medium", "low")
COURIER_STATUSES = ("available", "busy", "offline")
MAX_WEIGHT_KG = 100.0

# Gates.
MAX_DROP_RATE_PCT = 5.0
MIN_ROAD_ELEMENTS = 500
EXPECTED_ORDERS = 500
MAX_NULL_COORD_PCT = 1.0

# Routing.
SPEED_KMH = 40
SERVICE_MIN = 5
MAX_WAIT_MIN = 30
DAY_MIN = 1440
DEFAULT_WINDOW_START_MIN = 9 * 60
DEFAULT_WINDOW_END_MIN = 21 * 60
DEFAULT_WEIGHT_KG = 5.0
MAX_ROUTE_M = 50_000
LONG_ROUTE_KM = 200.0

# Spatial report defaults.
HOTSPOT_RADIUS_M = 1000.0
HOTSPOT_SEGMENTS = 32
DENSITY_CELL_DEG = 0.005
RADIUS_SEARCH_M = 5000.0
NEAR_ROUTE_LAT, NEAR_ROUTE_LON, NEAR_ROUTE_M = 30.06, 31.24, 2000.0
NEAREST_DRIVERS_K = 5
UTM_ZONE = 36
