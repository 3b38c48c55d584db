"""Several scheduled loads in one warehouse, and refreshes that include a table's sources."""

from __future__ import annotations

import datetime as dt

import pytest

from pitchline.plans import queries
from pitchline.plans.warehouse import SOURCES, with_sources
from pitchline.sources.store import Store
from tests import pages

DAYS = [dt.datetime(2024, 1, day) for day in (1, 2, 3, 4)]


def _grades(page_id, day, code, grade="6", batch=1):
    """A made-up grades page with one player, or without any."""
    rows = [pages.grade_row("d", code, f"P{code}", [(grade, grade)] * 3)] if code else []
    return {"page_id": page_id, "feed": "grades", "match_day_id": f"S23M{page_id:02d}", "ingest_seq": batch,
            "load_ts": day, "body": pages.grades_page([("Alfa", rows)])}


def test_sources_come_first_and_once():
    for table, sources in SOURCES.items():
        order = with_sources([table, table])
        assert order[-1] == table and len(set(order)) == len(order) and set(sources) < set(order)
    assert with_sources(["ft_match", "dm_coach"]) == ["st_match", "dm_coach", "ft_match"]
    with pytest.raises(ValueError):
        with_sources(["nope"])


def test_refresh_with_sources_twice_in_one_warehouse(spark, sf001, tmp_path):
    store = Store(spark, str(tmp_path / "warehouse"))
    first, second = (queries.refresh_with_upstream(spark, sf001, ("ft_match",), store=store).collect() for _ in range(2))
    assert first == second
    assert [(r.table_name, r.position) for r in first] == [("st_match", 1), ("dm_coach", 2), ("ft_match", 3)]
    assert {r.table_name: r.rows_number for r in first}["ft_match"] == queries.ft_match(spark, sf001).count()
    assert store.read("refresh_log").count() == 6 and not store.exists("dm_team")
