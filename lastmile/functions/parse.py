"""Parsing of the loosely typed text columns of landed records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lastmile import constants as K

# Patterns end in \z: $ would also match before a final newline.
# ISO date-time: date, 'T' or one space, hh:mm:ss, optional fraction, optional zone.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})\z"
# Clock time as order validation accepts it: 1-2 digit hour, ':', 1-2 digit minute.
CLOCK_TEXT = r"^([0-9]{1,2}):([0-9]{1,2})\z"
# Clock time as routing reads it: any digits, ':', any digits.
LOOSE_CLOCK_TEXT = r"^([0-9]+):([0-9]+)\z"


def iso_timestamp_utc(text: Column) -> Column:
    """Timestamp from ISO text; zone-less text is UTC whatever the session zone.

    Text that is not an ISO date-time, or names an impossible date or time,
    gives null.
    """
    zoned = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_DATETIME), zoned.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def clock_is_valid(text: Column) -> Column:
    """True when the text is h:m with hour 0-23 and minute 0-59 ('9:5' passes)."""
    hour = F.regexp_extract(text, CLOCK_TEXT, 1).try_cast("int")
    minute = F.regexp_extract(text, CLOCK_TEXT, 2).try_cast("int")
    return text.rlike(CLOCK_TEXT) & (hour <= 23) & (minute <= 59)


def window_minutes(text: Column, default: int) -> Column:
    """Minutes after midnight of 'digits:digits' text; ``default`` otherwise."""
    hour = F.regexp_extract(text, LOOSE_CLOCK_TEXT, 1).try_cast("long")
    minute = F.regexp_extract(text, LOOSE_CLOCK_TEXT, 2).try_cast("long")
    value = F.try_add(F.try_multiply(hour, F.lit(60)), minute).try_cast("int")
    return F.coalesce(F.when(text.rlike(LOOSE_CLOCK_TEXT), value), F.lit(default)).cast("int")


def load_units(weight_kg: Column) -> Column:
    """Load in 100 g units, truncated; a missing weight counts as 5 kg."""
    return F.floor(F.coalesce(weight_kg, F.lit(K.DEFAULT_WEIGHT_KG)) * 10).cast("long")


def capacity_units(capacity_kg: Column) -> Column:
    """Vehicle capacity in 100 g units; null when missing or NaN."""
    return F.when(capacity_kg.isNotNull() & ~F.isnan(capacity_kg), F.floor(capacity_kg * 10).cast("long"))


def speed_kmh(maxspeed_raw: Column, road_type: Column) -> Column:
    """Road speed from the maxspeed tag, falling back to the road class.

    Plain ASCII digits give that number; text containing 'mph' gives its first
    number times 1.609, truncated (null without a digit); anything else, such
    as '60 km/h' or '50;60', falls back to the class speed.
    """
    mph_digits = F.regexp_extract(maxspeed_raw, r"([0-9]+)", 1)
    mph_speed = F.when(mph_digits != "", F.floor(mph_digits.try_cast("double") * F.lit(K.MPH_TO_KMH)))
    by_class = F.lit(K.OTHER_CLASS_SPEED_KMH)
    for road_class, speed in reversed(list(K.CLASS_SPEED_KMH.items())):
        by_class = F.when(road_type == road_class, F.lit(speed)).otherwise(by_class)
    return (F.when(maxspeed_raw.rlike(r"^[0-9]+\z"), maxspeed_raw.try_cast("int"))
            .when(maxspeed_raw.contains("mph"), mph_speed.try_cast("int"))
            .otherwise(by_class)).cast("int")


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def in_valid_box(lat: Column, lon: Column) -> Column:
    """Coordinates present, not NaN and inside the service region (inclusive)."""
    return (is_finite(lat) & is_finite(lon)
            & lat.between(K.VALID_LAT_MIN, K.VALID_LAT_MAX)
            & lon.between(K.VALID_LON_MIN, K.VALID_LON_MAX))


def normalised_district(district: Column) -> Column:
    """District text trimmed and case-folded, for matching against zones."""
    return F.lower(F.trim(district))
