"""Goal reports and grade forecasts on rows worked out by hand."""

from __future__ import annotations

import pytest

from pitchline.operators import match_goals, reports

MATCHES = [
    ("S23M01", 1, "AAA", "BBB", 2, 1, "completed"),
    ("S23M02", 2, "BBB", "AAA", 0, 0, "completed"),
    ("S23M03", 3, "AAA", "BBB", 1, 0, "completed"),
    ("S23M04", 4, "AAA", "BBB", 1, 0, "ongoing"),
]
# event, batch, row, match, side, kind, minute
EVENTS = [
    (10, 1, 1, 1, "AAA", "goal", 10),
    (11, 1, 2, 1, "BBB", "own_goal", 50),
    (12, 1, 3, 1, "AAA", "goal", 70),
    (12, 2, 1, 1, "AAA", "penalty_goal", 80),  # corrected minute
    (13, 1, 4, 1, "BBB", "goal", 85),
    (13, 2, 2, 1, "BBB", "annulled", 85),
    (14, 1, 5, 1, "CCC", "goal", None),  # a team that did not play
    (15, 1, 6, 3, "AAA", "goal", 130),  # leaves match 3 out
    (16, 1, 7, 4, "AAA", "goal", 5),
]


@pytest.fixture
def matches(spark):
    return spark.createDataFrame(MATCHES, "match_day_id string, match_code_serie_a_api long, home_team_id string, "
                                          "away_team_id string, home_goals int, away_goals int, status string")


@pytest.fixture
def events(spark):
    return spark.createDataFrame(EVENTS, "event_code long, ingest_seq long, row_pos long, match_code_serie_a_api long, "
                                         "team_id string, kind string, minute int")


def test_late_goals(matches, events):
    got = {tuple(r) for r in match_goals.late_goals(matches, events).collect()}
    assert got == {("S23", "AAA", 2, 1, 0, 2), ("S23", "BBB", 2, 0, 1, -1)}


def test_half_form(matches, events):
    got = {tuple(r) for r in match_goals.half_form(matches, events).collect()}
    assert got == {("S23", "AAA", 1, 2, 1, 1, 0, 1, 0), ("S23", "BBB", 1, 2, 0, 1, 1, 0, 1),
                   ("S23", "AAA", 2, 2, 0, 2, 0, 1, 1), ("S23", "BBB", 2, 2, 0, 2, 0, 1, 1)}


def test_scores_against_players(spark, matches):
    players = spark.createDataFrame(
        [("S23M01", "AAA", 1, 0), ("S23M01", "BBB", 1, 0), ("S23M02", "AAA", 0, 0)],
        "match_day_id string, team_id string, goals_scored int, own_goals int")
    got = {tuple(r) for r in match_goals.reconcile_scores(matches, players).collect()}
    assert got == {("S23M01", "AAA", "home", "AAA", 2, 1, "differs"),
                   ("S23M02", "BBB", "home", "BBB", 0, None, "no_grades"),
                   ("S23M02", "BBB", "away", "AAA", 0, None, "no_grades")}


def test_forecasts_use_earlier_days_only(spark):
    days = spark.createDataFrame([("S23M01", "S23", 1), ("S24M01", "S24", 1), ("S24M02", "S24", 2)],
                                 "match_day_id string, season_id string, number int")
    seasons = spark.createDataFrame([("S23", 2023), ("S24", 2024)], "season_id string, year_start int")
    grades = [("S23M01", 1, 6.0), ("S23M01", 2, 8.0), ("S24M01", 1, 9.0), ("S24M02", 3, 1.0)]

    def forecast(rows):
        played = spark.createDataFrame([(d, p, "AAA", 0.0) for d, p, _ in rows],
                                       "match_day_id string, player_id long, team_id string, fanta_bonus_total double")
        graded = spark.createDataFrame([(d, p, "AAA", "FPI", g) for d, p, g in rows],
                                       "match_day_id string, player_id long, team_id string, data_source_id string, grade double")
        found = reports.forecast_grades(played, graded, days, seasons, 2024, "FPI", weight=1.0)
        return {(r.match_day_id, r.player_id): r.forecast for r in found.collect()}

    assert forecast(grades) == pytest.approx({("S24M01", 1): 6.5, ("S24M02", 3): 23 / 3})
    assert forecast(grades[:3])[("S24M01", 1)] == pytest.approx(6.5)
