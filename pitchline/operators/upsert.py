"""Keyed upserts where the last row wins.

Rows carry an order (for staged tables ``(ingest_seq, row_pos)``: a higher batch number is a
later load, and within a batch a later row wins). The winner supplies every column, NULLs
included. The merge is a single hash-partitioned aggregation: Spark combines duplicates on the
map side before the shuffle, so repeated loads of the same keys shrink before they move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_wins(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order``; remaining ties go to the greatest row.

    Breaking ties on the whole row makes the result independent of partitioning and arrival
    order, so loading the same batches again in any grouping gives the same table.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    ranked = list(order) + [c for c in rest if c not in order]
    winner = F.max(F.struct(*[F.col(c) for c in ranked])).alias("_winner")
    merged = df.groupBy(*keys).agg(winner)
    return merged.select(*keys, *[F.col(f"_winner.{c}").alias(c) for c in rest]).select(*df.columns)


def upsert(stored: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """Insert new keys and overwrite every column of existing keys; other stored rows stay.

    Within the batch the greatest ``order`` wins; the batch always beats the stored table.
    """
    batch = batch.select(*stored.columns)
    if order:
        batch = last_wins(batch, keys, order)
    kept = stored.join(batch.select(*keys), on=list(keys), how="left_anti")
    return kept.unionByName(batch)
