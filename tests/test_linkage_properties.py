"""Properties of the player links and the auction sheet on the given tables, odd rows included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitchline.plans import queries
from pitchline.plans.warehouse import Warehouse


@pytest.fixture(params=["sf001", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_links_are_one_to_one_within_a_team(spark, tables):
    w = Warehouse(spark, tables)
    first, second, third = w.link_passes
    links = [tuple(r) for p in (first, second, third.drop("score")) for r in p.collect()]
    assert len({fm for _, _, fm in links}) == len(links)
    assert len({fpi for _, fpi, _ in links}) == len(links)
    fpi_team = {r.code_fpi: r.team_id for r in w.fpi.collect()}
    fm_team = {r.code_fm: r.team_id for r in w.fm.collect()}
    assert all(fpi_team[fpi] == team == fm_team[fm] for team, fpi, fm in links)
    assert all(r.score >= 80 for r in third.collect())


def test_unmatched_and_linked_cover_the_roster_snapshot(spark, tables):
    w = Warehouse(spark, tables)
    linked = {r.code_fm for r in w.links.collect()}
    unmatched = [r.code_fm for r in queries.unmatched_players(spark, tables).collect()]
    assert len(unmatched) == len(set(unmatched)) and not linked & set(unmatched)
    snapshot = w.fm.select("load_ts", "season_id").distinct()
    everyone = w.fm_valid.join(snapshot, ["load_ts", "season_id"], "left_semi")
    assert linked | set(unmatched) == {r.code_fm for r in everyone.collect()}


def test_auction_sheet_rows_order_and_statistics(spark, tables):
    w = Warehouse(spark, tables)
    sheet = queries.auction_sheet(spark, tables).collect()
    roster = w.auction_roster().collect()
    assert sorted(r.name for r in sheet) == sorted(r.name for r in roster)
    keys = [(r.team_id, r.role, -r.value) for r in sheet]
    assert keys == sorted(keys)
    stats = {r.player_id: r for r in w.player_season_stats().collect()}
    links = {r.code_fm: r.code_fpi for r in w.links.collect()}
    by_name_value = {(r.name, r.team_id, r.value): r.code_fm for r in roster}
    for row in sheet:
        code_fpi = links.get(by_name_value[(row.name, row.team_id, row.value)])
        expected = stats.get(code_fpi)
        if expected is None:
            assert row.player_id is None and row.appearances is None
        else:
            assert (row.player_id, row.appearances, row.fanta_grade) == (
                expected.player_id, expected.appearances, expected.fanta_grade)


def test_exported_sheet_reads_back_as_the_sheet(spark, sf001):
    sheet = queries.auction_sheet(spark, sf001)
    back = queries.export_auction_sheet(spark, sf001)
    assert back.columns == sheet.columns
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in sheet.collect()] or sorted(
        map(tuple, back.collect()), key=str) == sorted(map(tuple, sheet.collect()), key=str)
    assert back.filter(F.col("name").isNull()).count() == 0
