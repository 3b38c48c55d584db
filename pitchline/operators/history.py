"""Which row of a key was current between which load batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchline.operators.upsert import last_wins


def versions(rows: DataFrame, keys: Sequence[str], batch: str = "ingest_seq", position: str = "row_pos") -> DataFrame:
    """Every version that a key has had, with the batch that began it and the one that replaced it.

    The state of a key after a batch is the row that :func:`last_wins` would keep of all batches up to it. Batches that
    repeat the state add nothing, and a state that comes back later is a new version. Returns the keys, ``known_from``,
    ``known_until`` (NULL for the current version) and the other columns.

    Rows of one batch are merged before the shuffle, so a task sorts at most one row for each batch of a key.
    """
    payload = [c for c in rows.columns if c not in (*keys, batch, position)]
    states = last_wins(rows, [*keys, batch], [position])
    in_order = Window.partitionBy(*keys).orderBy(batch)
    state = F.struct(*payload)
    changed = F.row_number().over(in_order) == 1
    changed |= ~state.eqNullSafe(F.lag(state).over(in_order))
    begun = states.withColumn("begins", changed).filter("begins")
    return begun.select(*keys, F.col(batch).alias("known_from"), F.lead(batch).over(in_order).alias("known_until"), *payload)


def as_known_after(versions: DataFrame, batch: int) -> DataFrame:
    """The table as it was after a load batch."""
    current = (F.col("known_from") <= batch) & (F.col("known_until").isNull() | (F.col("known_until") > batch))
    return versions.filter(current).drop("known_from", "known_until")
