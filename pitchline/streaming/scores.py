"""Changes of score in live matches, followed as a stream of match batches.

Every micro-batch compares its rows with each other and with the last score of each match, which the micro-batch
before left in the work folder. A micro-batch that is repeated after a stop starts from the same scores and finds
the same changes again; they are reported once.

Files must arrive in the order of their load batches: a micro-batch never holds rows older than those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitchline.operators.quality import keep_valid, match_rules
from pitchline.operators.staging import MATCH_KEY, ORDER
from pitchline.operators.upsert import last_wins
from pitchline.sources.store import Store

CHANGES = "score_changes"

CHANGE_SCHEMA = ("match_day_id string, home_team_id string, ingest_seq bigint, row_pos bigint, home_before int, "
                 "away_before int, home_goals int, away_goals int, duration_minutes int, status string")


def find_changes(rows: DataFrame, last: DataFrame | None = None) -> DataFrame:
    """Rows whose score differs from the row before them of the same match, ``last`` holding each match's last row."""
    rows = rows.withColumn("known", F.lit(False))
    if last is not None:
        rows = rows.unionByName(last.withColumn("known", F.lit(True)))
    in_order = Window.partitionBy(*MATCH_KEY).orderBy(*ORDER, F.desc("known"))
    return (
        rows.withColumns({f"{side}_before": F.lag(f"{side}_goals").over(in_order) for side in ("home", "away")})
        .filter("NOT known AND (home_goals != home_before OR away_goals != away_before)")
        .select(*[F.col(name).cast(kind).alias(name) for name, kind in (c.split() for c in CHANGE_SCHEMA.split(", "))])
    )


def apply_micro_batch(batch: DataFrame, batch_id: int, work_dir: str) -> None:
    """Write the changes of one micro-batch, then the last row of every match so far (one narrow row per match)."""
    store = Store(batch.sparkSession, work_dir)
    rows = keep_valid(batch, match_rules(batch.columns)).select(
        *MATCH_KEY, *ORDER, "home_goals", "away_goals", "duration_minutes", "status")
    last = store.read(f"last_scores/{batch_id - 1}")
    store.write(find_changes(rows, last), f"{CHANGES}/{batch_id}")
    store.write(last_wins(rows if last is None else rows.unionByName(last), MATCH_KEY, ORDER), f"last_scores/{batch_id}")


def start_score_stream(spark: SparkSession, source_dir: str, work_dir: str, max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start the stream of match batches found in ``source_dir``, or resume it from its checkpoint."""
    source = spark.readStream.schema(spark.read.parquet(source_dir).schema)
    if max_files_per_trigger:
        source = source.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        source.parquet(source_dir).writeStream
        .foreachBatch(lambda df, batch_id: apply_micro_batch(df, batch_id, work_dir))
        .option("checkpointLocation", f"{work_dir.rstrip('/')}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def score_changes(spark: SparkSession, work_dir: str) -> DataFrame:
    """All changes reported so far; a repeated micro-batch wrote the same rows again."""
    found = spark.read.schema(CHANGE_SCHEMA).parquet(f"{work_dir.rstrip('/')}/{CHANGES}/*/*")
    return found.dropDuplicates([*MATCH_KEY, *ORDER])
