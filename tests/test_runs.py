"""Whole runs: refreshing the warehouse and merging player links into the stored link table."""

from __future__ import annotations

import datetime as dt

import pytest

from pitchline.operators import linkage
from pitchline.plans import queries
from pitchline.plans.warehouse import REFRESH_ORDER, Warehouse
from pitchline.sources.store import Store
from tests.compare import normalized

RUN = dt.datetime(2025, 1, 1, 12, 0, 0)


def test_refresh_writes_every_table_in_order_and_logs_it(spark, sf001, tmp_path):
    store = Store(spark, str(tmp_path / "wh"))
    log = queries.refresh_warehouse(spark, sf001, store=store, run_time=RUN)
    logged = {r.table_name: r.rows_number for r in log.collect()}
    assert list(logged) == REFRESH_ORDER
    lazy = Warehouse(spark, sf001)
    for name in ("dm_season", "ft_player_match", "ft_player_grade", "st_player_cross_source_mapping"):
        written = store.read(name)
        assert written.count() == logged[name] == lazy.table(name).count()
    grade = store.read("ft_player_grade").drop("season_id")
    assert normalized(grade.collect()) == normalized(lazy.player_grade.collect())
    assert {r.table_name for r in store.read("refresh_log").collect()} == set(REFRESH_ORDER)


def test_refresh_of_a_subset_and_unknown_names(spark, sf001, tmp_path):
    store = Store(spark, str(tmp_path / "wh"))
    log = queries.refresh_warehouse(spark, sf001, tables=["dm_team", "dm_season"], store=store, run_time=RUN)
    assert [r.table_name for r in log.collect()] == ["dm_season", "dm_team"]
    with pytest.raises(ValueError):
        queries.refresh_warehouse(spark, sf001, tables=["nope"], store=Store(spark, str(tmp_path / "other")))


def test_links_of_other_seasons_stay_and_the_current_season_is_replaced(spark):
    stored = spark.createDataFrame([("S23", 1, 10), ("S24", 2, 20), ("S24", 3, 30)],
                                   "season_id string, code_fpi long, code_fm long")
    current = spark.createDataFrame([("S24", 4, 40)], "season_id string, code_fpi long, code_fm long")
    season = spark.createDataFrame([("S24",)], "season_id string")
    merged = sorted(tuple(r) for r in linkage.merge_links(stored, current, season).collect())
    assert merged == [("S23", 1, 10), ("S24", 4, 40)]


STAGED = ["st_match_day", "st_match", "st_fpi_player_match", "st_fpi_player", "st_fm_player"]
