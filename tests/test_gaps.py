"""What the next run must fetch: seasons, match days and price seasons, on rows built here."""

from __future__ import annotations

import datetime as dt

from pitchline.operators import gaps, staging, warehouse
from pitchline.plans import queries

DAY_SCHEMA = ("ingest_seq long, row_pos long, season_code_serie_a_api long, season_year_start int, "
              "code_serie_a_api long, number int, status string")
LISTED_SCHEMA = "season_year_start int, season_code long, position int"


def _setup(spark, day_rows):
    days = staging.staged_days(spark.createDataFrame(day_rows, DAY_SCHEMA))
    seasons = warehouse.dm_season(days)
    weights = spark.createDataFrame([("include_seasons_from_year", 2000.0)], "key string, value double")
    listed = spark.createDataFrame([(1999, 1, 1), (2000, 2, 2), (2022, 3, 3), (2023, 4, 4), (2024, 5, 5)],
                                   LISTED_SCHEMA)
    return days, seasons, weights, listed


def test_pending_seasons_from_the_earliest_ongoing_season(spark):
    days, seasons, weights, listed = _setup(spark, [
        (1, 1, 3, 2022, 31, 1, "completed"), (1, 2, 4, 2023, 41, 1, "ongoing"), (1, 3, 5, 2024, 51, 1, "upcoming")])
    got = sorted(r.season_year_start for r in gaps.pending_seasons(listed, seasons, days, weights).collect())
    assert got == [2023, 2024]


def test_pending_seasons_without_any_season_start_from_the_parameter(spark):
    days, seasons, weights, listed = _setup(spark, [])
    got = sorted(r.season_year_start for r in gaps.pending_seasons(listed, seasons, days, weights).collect())
    assert got == [2000, 2022, 2023, 2024]


def test_pending_seasons_empty_when_nothing_is_ongoing(spark):
    days, seasons, weights, listed = _setup(spark, [(1, 1, 3, 2022, 31, 1, "completed")])
    assert gaps.pending_seasons(listed, seasons, days, weights).count() == 0


def test_pending_match_days_and_price_seasons(spark):
    days, seasons, _, _ = _setup(spark, [
        (1, 1, 15, 2015, 151, 1, "completed"), (1, 2, 15, 2015, 152, 2, "completed"),
        (1, 3, 16, 2016, 161, 1, "ongoing"), (1, 4, 16, 2016, 162, 2, "upcoming")])
    match_days = warehouse.dm_match_day(days, seasons)
    matches = spark.createDataFrame([("S15M01",)], "match_day_id string")
    got = [(r.match_day_id, r.code_serie_a_api) for r in gaps.pending_match_days(match_days, matches).collect()]
    assert got == [("S15M02", 152), ("S16M01", 161)]
    snapshots = spark.createDataFrame([(dt.datetime(2016, 8, 1), "S15")], "load_ts timestamp_ntz, season_id string")
    price = [(r.year_start, r.season_id, r.season_tag) for r in gaps.pending_price_seasons(seasons, snapshots).collect()]
    assert price == [(2016, "S16", "2016-17")]


def test_worklist_limits_can_be_lifted(spark, sf001):
    every = queries.incomplete_grade_days(spark, sf001, limit=10_000).count()
    listed = queries.landing_worklist(spark, sf001, match_day_limit=2, price_season_limit=1, grade_day_limit=10_000)
    counts = {r.feed: r["count"] for r in listed.groupBy("feed").count().collect()}
    assert every > 1 and counts["grades"] == every
    assert counts.get("match_day", 0) <= 2 and counts["prices"] == 1
