"""The best squad for a budget, against all squads of small player lists."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from pitchline.operators.squad import auction_squad, choose

SMALL = {"G": 1, "D": 2}

SHEET = "name string, role string, team_id string, value int, player_id bigint, appearances long, fanta_grade double"


def most_points(players: list[tuple[str, int, float]], budget: int) -> float | None:
    """Greatest total of points over every affordable squad; players are (role, price, points)."""
    by_role = {role: [p for p in players if p[0] == role] for role in SMALL}
    squads = (g + d for g in itertools.combinations(by_role["G"], 1) for d in itertools.combinations(by_role["D"], 2))
    return max((sum(p[2] for p in s) for s in squads if sum(p[1] for p in s) <= budget), default=None)


@pytest.mark.parametrize("seed", range(40))
def test_no_squad_has_more_points(seed):
    rng = random.Random(seed)
    players = [(rng.choice("GD"), rng.randint(1, 7), float(rng.randint(-3, 20))) for _ in range(rng.randint(0, 10))]
    roles, prices, points = (np.array([p[i] for p in players]) for i in range(3))
    totals = []
    for budget in range(1, 16):
        rows = choose(prices, points, roles, budget, SMALL)
        best = most_points(players, budget)
        if best is None:
            assert rows == []
            continue
        chosen = [players[i] for i in rows]
        assert len(set(rows)) == 3 and sorted(p[0] for p in chosen) == ["D", "D", "G"]
        assert sum(p[1] for p in chosen) <= budget
        assert sum(p[2] for p in chosen) == best
        totals.append(best)
    assert totals == sorted(totals)


def test_squad_from_a_sheet(spark):
    rng = random.Random(1)
    rows = [(f"p{i}", rng.choice("GDX"), "AAA", rng.randint(1, 4), i, rng.randint(1, 9), 6.0) for i in range(60)]
    rows += [("unlinked", "D", "AAA", 1, None, None, None), (None, None, None, None, None, None, None)]
    sheet = spark.createDataFrame(rows, SHEET)
    squad = auction_squad(sheet, 6, SMALL).collect()
    assert len(squad) == 3
    assert {r.total_points for r in squad} == {most_points([(r[1], r[3], (r[5] or 0) * 6.0) for r in rows[:-1]], 6)}


def test_no_row_without_a_full_squad(spark):
    sheet = spark.createDataFrame([("a", "G", "AAA", 1, 1, 1, 6.0), ("b", "D", "AAA", 1, None, None, None)], SHEET)
    assert auction_squad(sheet, 10, SMALL).count() == 0
    assert auction_squad(sheet.limit(0), 10, SMALL).count() == 0
    with_two = sheet.unionByName(sheet.filter("role = 'D'"))
    assert [r.player_id for r in auction_squad(with_two, 3, SMALL).orderBy("role").collect()] == [None, None, 1]
