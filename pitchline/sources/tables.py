"""Access to the landed and staged tables of one warehouse folder.

A folder holds one Parquet dataset per table, named ``<table>.parquet``. Reads are lazy: each
job declares only the columns and filters it needs, and Spark pushes them into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables a warehouse folder holds, as landed or extracted upstream of the jobs.
LANDED_PAGES = "landed_pages"
CALENDAR_ROWS = "calendar_rows"
MATCH_ROWS = "match_rows"
GRADE_ROWS = "grade_rows"
PRICE_ROWS = "price_rows"
ROSTER_ROWS = "roster_rows"
BONUS_WEIGHTS = "bonus_weights"
MATCH_FIXES = "match_fixes"
REFRESH_LOG = "refresh_log"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a warehouse folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy handles on every table of a warehouse folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
