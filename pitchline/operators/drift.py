"""How far the grades of a load batch lie from all grades loaded before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchline.operators.warehouse import GRADE_SERIES

# A sketch of this size gives the rank of a value within 0.2 % of all values, and exactly for small batches.
SKETCH_SIZE = 4096
# Distributions are compared at this many evenly spaced ranks, which adds half a step on either side.
RANKS = 250


def grade_drift(valid_rows: DataFrame) -> DataFrame:
    """Per load batch and series: the number of grades, their median and the greatest gap to the earlier distribution.

    ``drift`` is the greatest difference, over all grades, between the shares of this batch and of all earlier ones that lie at or below
    it; NULL for the first batch. It is right to 0.01. Every batch is read once, into a quantile sketch; what came before a batch is the merged
    sketches of its predecessors, so only one small row per batch and series is ever sorted.
    """
    wide = valid_rows.select("ingest_seq", *[F.col(column).alias(series) for series, column in GRADE_SERIES.items()])
    grades = wide.unpivot(["ingest_seq"], list(GRADE_SERIES), "series", "grade")
    batches = grades.groupBy("ingest_seq", "series").agg(
        F.count("grade").alias("grades"), F.kll_sketch_agg_double("grade", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    earlier = Window.partitionBy("series").orderBy("ingest_seq").rowsBetween(Window.unboundedPreceding, -1)
    merged = batches.select(
        "*", F.sum("grades").over(earlier).alias("before"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).over(earlier).alias("past")
    )
    ranks = F.array(*[F.lit((k + 0.5) / RANKS) for k in range(RANKS)])
    found = merged.select(
        "ingest_seq", "series", "grades",
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("median"),
        F.kll_sketch_get_quantile_double("sketch", ranks).alias("now"),
        F.when(F.col("before") > 0, F.kll_sketch_get_quantile_double("past", ranks)).alias("then"),
    )
    key = ["ingest_seq", "series"]
    points = found.select(*key, F.explode("now").alias("grade"), F.lit(1).alias("step")).unionByName(
        found.select(*key, F.explode("then").alias("grade"), F.lit(-1).alias("step"))
    )
    steps = points.groupBy(*key, "grade").agg(F.sum("step").alias("step"))
    up_to = Window.partitionBy(*key).orderBy("grade")
    gaps = steps.select(*key, F.abs(F.sum("step").over(up_to)).alias("gap")).groupBy(*key).agg((F.max("gap") / RANKS).alias("gap"))
    return found.join(gaps, key).select(
        *key, "grades", "median", F.when(F.col("then").isNotNull(), F.col("gap")).alias("drift")
    )
