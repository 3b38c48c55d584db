"""Expected goals and strength of schedule against their defining equations."""

from __future__ import annotations

import tracemalloc
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from pitchline.operators.strength import _fit_season, expected_goals, schedule_strength
from pitchline.plans.warehouse import Warehouse

SCHEMA = "match_day_id string, home_team_id string, away_team_id string, home_goals int, away_goals int, status string"


def made_up(spark, rows):
    return spark.createDataFrame([(*r, "completed") for r in rows], SCHEMA)


def assert_totals_agree(rows):
    totals = defaultdict(lambda: np.zeros(2))
    for r in rows:
        season = r.match_day_id[:3]
        for key, pair in {
            ("at home",): (r.home_goals, r.expected_home),
            ("scored", r.home_team_id): (r.home_goals, r.expected_home),
            ("conceded", r.home_team_id): (r.away_goals, r.expected_away),
        }.items():
            totals[season, *key] += pair
        totals[season, "scored", r.away_team_id] += (r.away_goals, r.expected_away)
        totals[season, "conceded", r.away_team_id] += (r.home_goals, r.expected_home)
    assert all(actual == pytest.approx(expected, rel=1e-4, abs=1e-4) for actual, expected in totals.values())


def test_goals_agree_in_total(spark, data_root):
    for size in ("sf0.01", "sf0.1"):
        matches = Warehouse(spark, f"{data_root}/{size}").matches
        rows = expected_goals(matches).collect()
        assert len(rows) == matches.filter("status = 'completed'").count()
        assert_totals_agree(rows)


def test_means_equal_proportional_fitting(spark):
    rng = np.random.default_rng(5)
    teams = ["AAA", "BBB", "CCC", "DDD"]
    rows = [(f"S20M{k:02}", h, a, int(rng.poisson(2)), int(rng.poisson(1))) for k, (h, a) in enumerate((h, a) for h in teams for a in teams if h != a)]
    attack, defence, factor = dict.fromkeys(teams, 1.0), dict.fromkeys(teams, 1.0), 1.0
    for _ in range(3000):
        for t in teams:
            attack[t] = sum(hg if h == t else ag for _, h, a, hg, ag in rows if t in (h, a)) / sum(
                factor * defence[a] if h == t else defence[h] for _, h, a, _, _ in rows if t in (h, a))
        for t in teams:
            defence[t] = sum(ag if h == t else hg for _, h, a, hg, ag in rows if t in (h, a)) / sum(
                attack[a] if h == t else factor * attack[h] for _, h, a, _, _ in rows if t in (h, a))
        factor = sum(r[3] for r in rows) / sum(attack[h] * defence[a] for _, h, a, _, _ in rows)
    for r in expected_goals(made_up(spark, rows)).collect():
        assert r.expected_home == pytest.approx(factor * attack[r.home_team_id] * defence[r.away_team_id], abs=1e-5)
        assert r.expected_away == pytest.approx(attack[r.away_team_id] * defence[r.home_team_id], abs=1e-5)


def test_teams_without_goals_and_seasons_of_one_match(spark):
    rows = [("S20M01", "AAA", "BBB", 3, 0), ("S20M02", "BBB", "CCC", 0, 2), ("S20M03", "CCC", "AAA", 1, 1), ("S21M01", "AAA", "BBB", 0, 0), ("S22M01", "AAA", "BBB", 4, 0)]
    found = expected_goals(made_up(spark, rows)).collect()
    assert_totals_agree(found)
    assert all(r.expected_away < 1e-4 for r in found if r.away_team_id == "BBB")
    assert expected_goals(made_up(spark, rows).filter("false")).count() == 0


def assert_balanced(matches, found):
    """Solves the same equations with a dense matrix."""
    for season in {r.season_id for r in found}:
        rows = {r.team_id: r for r in found if r.season_id == season}
        teams = sorted(rows)
        left, met = np.zeros((len(teams), len(teams))), np.zeros((len(teams), len(teams)))
        for m in (m for m in matches if m.match_day_id[:3] == season):
            h, a = teams.index(m.home_team_id), teams.index(m.away_team_id)
            met[h, a] += 1
            met[a, h] += 1
            left[h, a] += 3 * (m.home_goals < m.away_goals) + (m.home_goals == m.away_goals)
            left[a, h] += 3 * (m.home_goals > m.away_goals) + (m.home_goals == m.away_goals)
        left[left.sum(axis=1) == 0] = 1
        share = left / left.sum(axis=1, keepdims=True)
        strength = np.linalg.solve(np.eye(len(teams)) - 0.85 * share.T, np.full(len(teams), 0.15))
        assert strength.mean() == pytest.approx(1)
        assert [rows[t].strength for t in teams] == pytest.approx(strength)
        assert [rows[t].schedule for t in teams] == pytest.approx(met @ strength / met.sum(axis=1))
        assert [rows[t].matches for t in teams] == met.sum(axis=1).tolist()


def test_strengths_solve_their_equations(spark, data_root):
    matches = Warehouse(spark, f"{data_root}/sf0.1").matches.filter("status = 'completed'")
    assert_balanced(matches.collect(), schedule_strength(matches).collect())
    # AAA has left no points to anybody.
    small = made_up(spark, [("S20M01", "AAA", "BBB", 3, 0), ("S20M02", "BBB", "CCC", 0, 0), ("S20M03", "CCC", "AAA", 1, 2)])
    assert_balanced(small.collect(), schedule_strength(small).collect())
    assert schedule_strength(small.filter("false")).count() == 0


def test_many_teams_are_fitted_in_little_memory():
    rng = np.random.default_rng(8)
    n = 3000
    teams = np.array([f"T{k:04}" for k in range(n)])
    home = np.repeat(np.arange(n), 10)
    away = (home + np.tile(rng.choice(np.arange(1, n), 10, replace=False), n)) % n
    pairs = pd.DataFrame({"season_id": "S20", "home_team_id": teams[home], "away_team_id": teams[away], "games": 1,
                          "home_goals": rng.poisson(2, len(home)), "away_goals": rng.poisson(1, len(home))})
    tracemalloc.start()
    found = _fit_season(pairs)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 8 * n * n  # one matrix of doubles with a row and a column for each team has 72 MB
    scored = np.bincount(home, pairs.home_goals, n) + np.bincount(away, pairs.away_goals, n)
    expected = np.bincount(home, found.expected_home, n) + np.bincount(away, found.expected_away, n)
    assert expected == pytest.approx(scored, rel=1e-4, abs=1e-4)
    assert found.expected_home.sum() == pytest.approx(pairs.home_goals.sum())
