"""lastmile: Spark-native jobs for a last-mile delivery service.

The package turns raw landed tables (parcels, courier reports, map extracts,
route plans) into cleaned, enriched and planned tables and the reports built on
them.  Every job is a plain function from DataFrames (or a table root folder)
to a DataFrame, so Catalyst plans the whole chain and one Spark application can
process any number of run dates at once.

Layout:

* ``functions``  - Column expressions: geodesy, parsing, formatting.
* ``sources``    - declared schemas, table readers and file sinks.
* ``operators``  - DataFrame -> DataFrame building blocks (cleaning, routes,
  couriers, roads, spatial measures, warehouse merges, reports).
* ``plans``      - named queries that read a table root and compose operators.
* ``streaming``  - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
