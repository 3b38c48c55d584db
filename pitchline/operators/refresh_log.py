"""The refresh log: one row per table update, and freshness questions asked of it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Every table of the warehouse, in the order a full refresh updates them.
WAREHOUSE_TABLES = [
    "st_match_day", "dm_season", "dm_match_day", "st_match", "dm_team", "dm_coach", "ft_match",
    "st_fpi_player", "st_fpi_player_match", "dm_player", "dm_data_source", "st_fm_player",
    "ft_player_role", "ft_player_grade", "ft_player_match", "st_player_cross_source_mapping",
]

LOG_SCHEMA = "table_name string, datetime_updated timestamp_ntz, rows_number bigint"


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal taken from the wall-clock text, so it does not depend on
    the time zone of the machine or of the session."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def refresh_rows(spark: SparkSession, counted: dict[str, DataFrame], run_time: dt.datetime) -> DataFrame:
    """One log row per table: (name, run time, total rows in the table after the update).

    Each table is counted by its own global aggregate, which always yields one row, so an
    empty table is logged with 0. The counts run as one Spark job when the result is used.
    """
    ts = ntz_literal(run_time)
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows_number")).select(
            F.lit(name).alias("table_name"), ts.alias("datetime_updated"), "rows_number"
        )
        for name, df in counted.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def log_refresh(log: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The log with new rows appended; earlier rows are never rewritten."""
    return log.select("table_name", F.col("datetime_updated").cast("timestamp_ntz"), "rows_number").unionByName(new_rows)


def table_freshness(
    spark: SparkSession,
    log: DataFrame,
    now: dt.datetime = dt.datetime(2024, 12, 15, 12, 0, 0),
    since: dt.datetime = dt.datetime(2024, 12, 10, 0, 0, 0),
    tables: list[str] | None = None,
) -> DataFrame:
    """Per warehouse table: last refresh, whether it was today, whether at or after ``since``."""
    names = spark.createDataFrame([(t,) for t in (tables or WAREHOUSE_TABLES)], "table_name string")
    last = log.groupBy("table_name").agg(F.max(F.col("datetime_updated").cast("timestamp_ntz")).alias("last_updated"))
    joined = names.join(last, "table_name", "left")
    today = F.lit(now.date()).cast("date")
    return joined.select(
        "table_name", "last_updated",
        F.coalesce(F.to_date("last_updated") == today, F.lit(False)).alias("updated_today"),
        F.coalesce(F.col("last_updated") >= ntz_literal(since), F.lit(False)).alias("updated_since"),
    )
