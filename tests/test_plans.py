"""Plan checks: Python runs only where pages are read or the fuzzy pass runs, and filters and
column choices reach the Parquet scans."""

from __future__ import annotations

import inspect
import json
import re

import pytest

from pitchline.plans import queries
from pitchline.sources.extract import feed_pages, match_day_entries
from pitchline.sources.store import Store
from tests import pages

PYTHON_NODES = re.compile(r"MapInArrow|MapInPandas|FlatMapCoGroupsInPandas|ArrowEvalPython|BatchEvalPython|PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class Unwritten(Store):
    """Hands tables on instead of writing them, so that a job's plan reaches from the landed pages to its result."""

    def write(self, df, name, partition_by=None):
        return df


def _whole_plan(spark, folder, name) -> str:
    job = getattr(queries, name)
    stores = "store" in inspect.signature(job).parameters
    return _plan(job(spark, folder, Unwritten(spark)) if stores else job(spark, folder))


@pytest.mark.parametrize("name", [
    "dm_season", "dm_match_day", "dm_coach", "ft_match", "ft_player_match", "ft_player_grade", "ft_player_role",
    "dm_player", "player_season_stats", "player_season_stats_all", "pending_match_days", "incomplete_grade_days",
    "upsert_last_wins", "rejection_summary", "match_name_role", "match_name",
    "extract_matches", "extract_roster_values", "apply_overrides",
])
def test_relational_and_json_jobs_stay_in_the_jvm(spark, sf001, name):
    assert not PYTHON_NODES.search(_plan(getattr(queries, name)(spark, sf001)))


@pytest.mark.parametrize("name, node", [
    ("extract_player_prices", "MapInArrow"),
    ("extract_player_matches", "MapInArrow"),
    ("extract_match_days", "MapInArrow"),
    ("match_fuzzy", "FlatMapCoGroupsInPandas"),
])
def test_python_runs_where_pages_are_read_or_names_scored(spark, sf001, name, node):
    assert node in _whole_plan(spark, sf001, name)


def test_feed_filter_and_columns_reach_the_page_scan(spark, sf001):
    plan = _whole_plan(spark, sf001, "extract_roster_values")
    assert "EqualTo(feed,roster)" in plan
    # The page body is read, but no column the roster job does not use.
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "body" in schema and "season_code" not in schema and "match_day_id" not in schema


def test_json_pages_are_validated_without_a_shuffle(spark, sf001):
    plan = _whole_plan(spark, sf001, "extract_roster_values")
    assert "Exchange" not in plan


def test_grades_pages_are_dealt_out_before_they_are_read(spark, sf001):
    plan = _plan(queries.extract_player_matches(spark, sf001))
    assert "hashpartitioning(page_id" in plan.split("MapInArrow", 1)[1]
    assert "Coalesce" in plan.split("hashpartitioning(page_id", 1)[1]  # the limit on readers is still there


def test_half_of_the_cores_read_landed_pages_at_a_time(spark, sf001, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    spark.read.parquet(f"{sf001}/landed_pages.parquet").repartition(4 * cores).write.parquet(str(tmp_path / "pages"))
    with_many_files = spark.read.parquet(str(tmp_path / "pages"))
    assert feed_pages(with_many_files, "roster").rdd.getNumPartitions() <= max(1, cores // 2)


def test_a_quarter_of_the_cores_read_landed_pages_at_a_time(spark, sf001, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    spark.read.parquet(f"{sf001}/landed_pages.parquet").repartition(4 * cores).write.parquet(str(tmp_path / "pages"))
    assert feed_pages(spark.read.parquet(str(tmp_path / "pages")), "grades").rdd.getNumPartitions() <= max(1, cores // 4)


def test_match_entries_are_stored_as_rows_of_their_own(spark, tmp_path):
    rows = [{"page_id": 1, "feed": "match_day", "ingest_seq": 1, "body": json.dumps({"data": [pages.match_entry(k) for k in range(3)]})},
            {"page_id": 2, "feed": "match_day", "ingest_seq": 1, "body": '{"data": []}'}, {"page_id": 3, "feed": "match_day", "ingest_seq": 1, "body": "{"}]
    store = Store(spark, str(tmp_path / "wh"))
    found, entries = match_day_entries(pages.landed(spark, rows), store.write)
    assert sorted((r.page_id, r._bad_json) for r in found.collect()) == [(1, False), (2, False), (3, True)]
    assert sorted((r.page_id, r.position, r.raw.match_id) for r in entries.collect()) == [(1, 1, "0"), (1, 2, "1"), (1, 3, "2")]
    assert store.read("parsed_pages_match_day").count() == 5


@pytest.mark.parametrize("name, table", [
    ("apply_overrides", "parsed_pages_match_day"), ("extract_matches", "parsed_pages_match_day"),
    
])
def test_json_pages_are_written_before_their_values_are_filtered(spark, sf001, tmp_path, name, table):
    store = Store(spark, str(tmp_path / "wh"))
    getattr(queries, name)(spark, sf001, store)
    assert store.exists(table)
