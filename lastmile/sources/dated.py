"""Tables that are replaced one run date at a time.

Every write puts its rows in a folder of its own and then logs the run dates
that it covers, also those that have no rows.  Readers take each run date from
the last write that covers it.  So a date whose new result is empty keeps no old
rows, the files of other dates stay as they are, and a write that fails half way
is never seen.  Files of replaced dates stay until someone deletes them.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG = "run_date date, number long, write string, columns string"


class DatedTable:
    """A Parquet table below ``path`` with a ``run_date`` column."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _writes(self) -> list[Row]:
        """The last write of every run date."""
        try:
            log = self.spark.read.schema(LOG).parquet(f"{self.path}/log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        last = F.max(F.struct("number", "write", "columns")).alias("last")
        return log.groupBy("run_date").agg(last).select("run_date", "last.*").collect()

    def replace(self, df: DataFrame, dates: Iterable[dt.date]) -> None:
        """Make the rows of ``df`` the whole content of ``dates``."""
        write = f"w{uuid.uuid4().hex}"
        number = 1 + max((w.number for w in self._writes()), default=0)
        df.write.partitionBy("run_date").parquet(f"{self.path}/rows/write={write}")
        log = self.spark.createDataFrame([(d, number, write, df.schema.json()) for d in dates], LOG)
        log.coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def dates(self) -> set[dt.date]:
        """The run dates that have been written."""
        return {w.run_date for w in self._writes()}

    def read(self, dates: Iterable[dt.date] | None = None) -> DataFrame:
        """The current rows, of all run dates or of ``dates``; only their files are read."""
        writes = self._writes()
        if not writes:
            raise ValueError(f"nothing has been written to {self.path}")
        columns = T.StructType.fromJson(json.loads(max(writes, key=lambda w: w.number).columns))
        wanted = None if dates is None else set(dates)
        current = [f"{w.run_date}/{w.write}" for w in writes if wanted is None or w.run_date in wanted]
        rows = self.spark.read.schema(T.StructType([*columns, T.StructField("write", T.StringType())])).parquet(
            f"{self.path}/rows")
        return rows.where(F.concat_ws("/", F.col("run_date").cast("string"), "write").isin(current)).select(*columns.names)
