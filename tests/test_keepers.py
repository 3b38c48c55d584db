"""Pairs of goalkeepers against a comparison of all pairs."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pitchline.operators.keepers import keeper_pairs
from pitchline.plans import queries


def all_pairs(rows):
    days: dict = {}
    for player, day, score in rows:
        mine = days.setdefault(player, {})
        mine[day] = max(mine.get(day, Decimal(-999)), Decimal(str(score)))

    def rounded(x):
        return float(x.quantize(Decimal("0.01"), ROUND_HALF_UP))

    out = set()
    for a, mine in days.items():
        found = []
        for b, theirs in days.items():
            if a != b:
                both = mine.keys() | theirs.keys()
                found.append((sum(max(x[d] for x in (mine, theirs) if d in x) for d in both), -b, len(both)))
        points, partner, shared = max(found, default=(None, None, None))
        out.add((a, partner and -partner, None if points is None else rounded(points), shared, rounded(sum(mine.values()))))
    return out


def test_equals_a_comparison_of_all_pairs(spark):
    r = random.Random(2)
    # Made up: twelve keepers, some of whom never play on the same days, with bad scores below zero and days with two scores.
    rows = [(k, f"S23M{d:02}", r.randint(-8, 32) / 4) for k in range(12) for d in range(k % 4 * 3, k % 4 * 3 + 4) for _ in range(r.randint(0, 2))]
    for part in (rows, [x for x in rows if x[0] < 2], [x for x in rows if x[0] == 1], rows[:0]):
        scores = spark.createDataFrame(part, "player_id long, match_day_id string, score double")
        assert set(map(tuple, keeper_pairs(scores).collect())) == all_pairs(part)


def test_one_row_per_keeper_of_the_season(spark, odd_dir):
    rows = queries.keeper_pairs(spark, odd_dir).collect()
    assert rows and len({r.player_id for r in rows}) == len(rows)
