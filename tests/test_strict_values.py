"""Texts that are nearly valid are refused, invalid pages are reported, and old batches never win. The pages are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitchline.functions.columns import decimal_comma, is_one_json_value
from pitchline.operators import quality, staging
from pitchline.plans import queries
from pitchline.sources.store import Store


def test_only_whole_json_values_count(spark):
    texts = {'{"data":[]}': True, ' {"a": 1}\n': True, '{"data":[]}] x': False, '{"data":[]}} x': False, '{"data":[]}, 2': False, '1}, {"b":2': False,
             '{"data":[]} x': False, '{"data":[': False, "": False}
    rows = spark.createDataFrame(list(texts.items()), "body string, whole boolean")
    assert rows.filter(F.coalesce(is_one_json_value("body"), F.lit(False)) != F.col("whole")).collect() == []


def test_only_plain_numbers_count(spark):
    texts = [("6,5", 6.5), (" 7 ", 7.0), ("-0.5", -0.5), ("7d", None), ("7f", None), ("0x1p3", None), ("NaN", None), ("Infinity", None), ("1,2,3", None), ("", None), (None, None)]
    rows = spark.createDataFrame(texts, "text string, number double")
    assert rows.filter(~decimal_comma("text").eqNullSafe(F.col("number"))).collect() == []


def test_a_line_feed_breaks_the_formats(spark, sf001):
    row = spark.read.parquet(f"{sf001}/match_rows.parquet").filter("status = 'completed' and time = '18:00:00' or time like '2%'").limit(1)
    bad = row.withColumn("match_day_id", F.concat("match_day_id", F.lit("\n"))).withColumn("time", F.concat("time", F.lit("\n")))
    assert {"day_id_format", "time_format"} <= set(quality.validate_rows(bad).first().reasons)


def test_older_batches_never_replace_newer_ones(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/match_rows.parquet")
    middle = rows.approxQuantile("ingest_seq", [0.5], 0.0)[0]
    whole, _ = staging.load_match_batches(rows)
    again, _ = staging.load_match_batches(rows.filter(F.col("ingest_seq") <= middle), whole)
    assert again.exceptAll(whole).count() == whole.exceptAll(again).count() == 0
    drifted = whole.withColumn("more", F.lit(1))
    with pytest.raises(staging.BatchColumnsError):
        staging.load_match_batches(rows, drifted)
    some = rows.filter(F.col("ingest_seq") > middle)
    fresh, _ = staging.load_match_batches(some, drifted, reset_on_drift=True)
    assert fresh.exceptAll(staging.load_match_batches(some)[0]).count() == 0


@pytest.mark.parametrize("job", ["match_days", "matches", "roster_values"])
def test_invalid_pages_are_reported(spark, sf001, tmp_path, job):
    store = Store(spark, str(tmp_path / "wh"))
    rows = getattr(queries, f"extract_{job}")(spark, sf001, store=store)
    invalid = store.read(f"{job}_invalid")
    assert rows.count() > 0 and rows.join(invalid, "page_id").count() == 0
    assert invalid.filter("error is null").count() == 0
    if job == "matches":
        assert invalid.count() > 0
