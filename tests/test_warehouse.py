"""Dimensions, facts, reports and gap lists on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitchline.operators import gaps, reports, staging, warehouse

DAY_SCHEMA = ("ingest_seq long, row_pos long, season_code_serie_a_api long, season_year_start int, "
              "code_serie_a_api long, number int, status string")


def _days(spark, rows):
    return staging.staged_days(spark.createDataFrame(rows, DAY_SCHEMA))


def test_season_status_and_match_day_ids(spark):
    days = _days(spark, [
        (1, 1, 23, 2023, 231, 1, "completed"),
        (1, 2, 24, 2024, 241, 1, "completed"),
        (2, 1, 24, 2024, 242, 2, "ongoing"),
        (3, 1, 24, 2024, 242, 39, "completed"),   # day number out of range: left out
        (3, 2, 25, 2025, 251, 1, "abandoned"),   # unknown status: left out
    ])
    seasons = warehouse.dm_season(days)
    assert sorted(tuple(r) for r in seasons.collect()) == [
        ("S23", "S23-24", 23, 2023, 2024, "completed"), ("S24", "S24-25", 24, 2024, 2025, "ongoing")]
    md = {r.match_day_id: tuple(r) for r in warehouse.dm_match_day(days, seasons).collect()}
    assert md["S24M02"] == ("S24M02", "S24", "S24-25 MD02", 242, 2, "ongoing")
    assert [tuple(r) for r in gaps.current_season(seasons).collect()] == [("S24",)]


def test_current_season_is_null_when_all_completed(spark):
    seasons = warehouse.dm_season(_days(spark, [(1, 1, 23, 2023, 231, 1, "completed")]))
    assert [tuple(r) for r in gaps.current_season(seasons).collect()] == [(None,)]


def test_coach_ids(spark):
    df = spark.createDataFrame([("Al", "De Bo"), ("Roberto", "D'Aversa"), ("Massimiliano", "Allegri")],
                               "n string, s string")
    got = [r[0] for r in df.select(warehouse.coach_id("n", "s") if hasattr(warehouse, "coach_id") else
                                   __import__("pitchline.functions.columns", fromlist=["coach_id"]).coach_id("n", "s"))
           .collect()]
    assert got == ["AL00-DEBO", "ROBE-DAVE", "MASS-ALLE"]


WEIGHTS = [("bonus_goal", 3.0), ("bonus_assist", 1.0), ("bonus_own_goal", -3.0), ("bonus_penalty_save", 3.0),
           ("bonus_penalty_miss", -3.0), ("bonus_yellow_card", -0.5), ("bonus_red_card", -1.0),
           ("bonus_clean_sheet", 1.0), ("bonus_goal_conceded", -1.0), ("include_seasons_from_year", 2000.0)]

GRADE_SCHEMA = (
    "match_day_id string, team_name string, code_fpi long, name string, role string, "
    "fantacalcio_punto_it_grade double, fantacalcio_punto_it_fanta_grade double, italia_grade double, "
    "italia_fanta_grade double, statistical_grade double, statistical_fanta_grade double, goals_scored int, "
    "goals_conceded int, own_goals int, penalties_scored int, penalties_missed int, penalties_saved int, "
    "assists int, yellow_card int, red_card int, subbed_in int, subbed_out int, ingest_seq long")


def _grade(day, code, role, grade, goals=0, conceded=0, pen_scored=0, pen_saved=0, assists=0, yellow=0, red=0,
           team="Alfa"):
    return (day, team, code, f"P{code}", role, grade, grade, grade, grade, grade, grade, goals, conceded, 0,
            pen_scored, 0, pen_saved, assists, yellow, red, 0, 0, 1)


def test_fanta_bonus(spark):
    grades = spark.createDataFrame([
        _grade("S23M01", 1, "G", 6.0, conceded=0, pen_saved=1, yellow=1),
        _grade("S23M01", 2, "G", 6.0, conceded=2),
        _grade("S23M01", 3, "D", 6.0, conceded=2),
        _grade("S23M01", 4, "A", 6.0, goals=2, pen_scored=1, assists=1, red=1),
    ], GRADE_SCHEMA)
    weights = spark.createDataFrame(WEIGHTS, "key string, value double")
    got = {r.player_id: r.fanta_bonus_total for r in warehouse.ft_player_match(grades, weights).collect()}
    assert got == {1: 3.5, 2: -2.0, 3: 0.0, 4: 6.0}


def test_missing_weight_is_an_error(spark):
    grades = spark.createDataFrame([_grade("S23M01", 1, "G", 6.0)], GRADE_SCHEMA)
    weights = spark.createDataFrame(WEIGHTS[1:], "key string, value double")
    with pytest.raises(Exception, match="bonus_goal"):
        warehouse.ft_player_match(grades, weights).collect()


def test_season_report_means_and_halves(spark):
    days = _days(spark, [(1, i, 23, 2023, 230 + i, n, "completed") for i, n in enumerate([5, 19, 20], 1)])
    seasons = warehouse.dm_season(days)
    match_days = warehouse.dm_match_day(days, seasons)
    grades = spark.createDataFrame([
        _grade("S23M19", 1, "A", 6.0, goals=1),      # bonus 3
        _grade("S23M20", 1, "A", 7.0),               # bonus 0
        _grade("S23M05", 2, "A", 6.0),
    ], GRADE_SCHEMA)
    weights = spark.createDataFrame(WEIGHTS, "key string, value double")
    stats = reports.player_season_stats(warehouse.ft_player_match(grades, weights), warehouse.ft_player_grade(grades),
                                        match_days, seasons, 2023, "FPI")
    got = {r.player_id: r for r in stats.collect()}
    p1 = got[1]
    assert (p1.appearances, p1.grade, p1.fanta_grade) == (2, 6.5, 8.0)
    assert (p1.first_half_appearances, p1.first_half_fanta_grade) == (1, 9.0)
    assert (p1.second_half_appearances, p1.second_half_fanta_grade) == (1, 7.0)
    assert (got[2].second_half_appearances, got[2].second_half_fanta_grade) == (None, None)


def test_rounding_is_half_away_from_zero_on_exact_hundredths(spark):
    from pitchline.functions.columns import round_mean_hundredths
    df = spark.createDataFrame([(2005, 2), (-2005, 2), (1, 3), (0, 0)], "s long, n long")
    got = [r[0] for r in df.select(round_mean_hundredths(F.col("s"), F.col("n"))).collect()]
    assert got == [10.03, -10.03, 0.0, None]


def test_incomplete_grade_days_thresholds(spark):
    days = _days(spark, [(1, i, 23, 2023, 230 + i, i, "completed") for i in range(1, 5)])
    seasons = warehouse.dm_season(days)
    match_days = warehouse.dm_match_day(days, seasons)
    rows = []
    for day, teams, players in [(1, 2, 4), (2, 2, 3), (3, 1, 4)]:
        for p in range(players):
            rows.append(_grade(f"S23M0{day}", 100 * day + p, "D", 6.0, team=f"T{p % teams}"))
    grades = spark.createDataFrame(rows, GRADE_SCHEMA)
    bad = gaps.incomplete_grade_days(match_days, seasons, grades, 2015, min_teams=2, min_players=4, limit=10)
    assert [r.match_day_id for r in bad.collect()] == ["S23M02", "S23M03", "S23M04"]


def test_auction_sheet_keeps_unlinked_rows_with_null_statistics(spark):
    roster = spark.createDataFrame([("AAA", 1, "Rossi", "D", 10, dt.datetime(2024, 1, 1), "S23")],
                                   "team_id string, code_fm long, name string, role string, value int, "
                                   "load_ts timestamp_ntz, season_id string")
    links = spark.createDataFrame([], "season_id string, code_fpi long, code_fm long")
    stats = spark.createDataFrame([], ", ".join(f"{c} {'double' if 'grade' in c else 'long'}"
                                                for c in reports.STAT_COLUMNS))
    (row,) = reports.auction_sheet(roster, links, stats).collect()
    assert row.name == "Rossi" and all(row[c] is None for c in reports.STAT_COLUMNS)
