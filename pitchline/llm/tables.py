"""Small helpers that several corpus operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from pitchline.sources.store import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """Write rows to the session's shared checkpoint folder and go on from there.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """Like ``saved``, but as Parquet: read by column, and sized, so that small tables can be broadcast.

    Loops need it, since a checkpoint hands on what is known of its columns, which doubles with every turn.
    """
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
