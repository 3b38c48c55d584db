"""Changes of score across micro-batches, repeated ones included."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitchline.streaming.scores import apply_micro_batch, find_changes, score_changes

ROW = "match_day_id string, home_team_id string, ingest_seq long, row_pos long, home_goals int, away_goals int, " \
      "duration_minutes int, status string"


def test_changes_are_those_of_the_row_before(spark):
    rows = spark.createDataFrame([
        ("D1", "AAA", 1, 0, 0, 0, 5, "ongoing"), ("D1", "AAA", 2, 0, 1, 0, 9, "ongoing"),
        ("D1", "AAA", 2, 1, 1, 0, 9, "ongoing"), ("D1", "AAA", 3, 0, 0, 0, None, "ongoing"),
        ("D1", "BBB", 2, 5, 3, 3, 9, "ongoing"),
    ], ROW)
    assert {tuple(r) for r in find_changes(rows).collect()} == {
        ("D1", "AAA", 2, 0, 0, 0, 1, 0, 9, "ongoing"), ("D1", "AAA", 3, 0, 1, 0, 0, 0, None, "ongoing")}


def test_micro_batches_and_repeats_report_every_change_once(spark, sf001, tmp_path):
    rows = spark.read.parquet(f"{sf001}/match_rows.parquet")
    cuts = [0, *rows.agg(F.percentile_approx("ingest_seq", [0.3, 0.98])).first()[0], 2**62]

    def changes(work, bounds, repeat=None):
        for number, (low, high) in enumerate(zip(bounds, bounds[1:])):
            for _ in range(2 if number == repeat else 1):
                apply_micro_batch(rows.filter(F.col("ingest_seq").between(low + 1, high)), number, str(tmp_path / work))
        return sorted(map(str, score_changes(spark, str(tmp_path / work)).collect()))

    whole = changes("whole", [0, 2**62])
    assert whole and changes("parts", cuts, repeat=1) == whole
