"""Elo ratings against a plain loop over the dates."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from pitchline.operators.ratings import team_ratings
from pitchline.plans import queries
from pitchline.plans.warehouse import Warehouse
from pitchline.sources.store import Store


def by_date(matches):
    rating, played, out = {}, {}, {}
    for day in sorted({m.date for m in matches}):
        change: dict = {}
        for m in (m for m in matches if m.date == day):
            home, away = (rating.get(t, 1500.0) for t in (m.home_team_id, m.away_team_id))
            result = 0.5 + ((m.home_goals > m.away_goals) - (m.home_goals < m.away_goals)) / 2
            gain = 20 * (result - 1 / (1 + 10 ** ((away - home) / 400)))
            for team, points in ((m.home_team_id, gain), (m.away_team_id, -gain)):
                change[team] = change.get(team, 0.0) + points
                played[team] = played.get(team, 0) + 1
        for team, points in change.items():
            rating[team] = rating.get(team, 1500.0) + points
            out[team, day] = (rating[team], played[team])
    assert not rating or sum(rating.values()) / len(rating) == pytest.approx(1500)
    return out


def assert_equal(rows, expected):
    assert {(r.team_id, r.date): r.matches for r in rows} == {key: matches for key, (_, matches) in expected.items()}
    assert all(r.rating == pytest.approx(expected[r.team_id, r.date][0], abs=1e-7) for r in rows)


def test_staged_matches(spark, sf001):
    matches = Warehouse(spark, sf001).matches.filter("status = 'completed'").collect()
    assert_equal(queries.team_ratings(spark, sf001).collect(), by_date(matches))


def test_several_matches_on_one_date(spark, tmp_path):
    r = random.Random(3)
    rows = [(f"S24M{k % 38:02}", f"H{k}"[:3], r.choice(["AAA", "BBB", "CCC"]), dt.date(2024, 1, 1 + k // 4), r.randint(0, 3), r.randint(0, 3), "completed") for k in range(60)]
    rows.append(("S24M99", "AAA", "BBB", dt.date(2024, 1, 1), 9, 0, "ongoing"))
    schema = "match_day_id string, home_team_id string, away_team_id string, date date, home_goals int, away_goals int, status string"
    matches = spark.createDataFrame(rows, schema)
    write = Store(spark, str(tmp_path / "wh")).write
    assert_equal(team_ratings(matches, write).collect(), by_date(matches.filter("status = 'completed'").collect()))
    assert team_ratings(matches.filter("false"), write).count() == 0
