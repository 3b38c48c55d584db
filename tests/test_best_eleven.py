"""The team of the match day against an enumeration of every formation, on built rows."""

from __future__ import annotations

import random

from pitchline.operators import reports


def _brute(rows):
    """rows: (day, player, team, role, fanta hundredths). Best eleven per day by enumeration."""
    best = {}
    for day in sorted({r[0] for r in rows}):
        by_role = {}
        for d, p, t, role, fg in rows:
            if d == day:
                by_role.setdefault(role, []).append((-fg, p, t))
        for role in by_role:
            by_role[role].sort()
        choice = None
        for i, (nd, nm, na) in enumerate(reports.FORMATIONS):
            need = {"G": 1, "D": nd, "M": nm, "A": na}
            if any(len(by_role.get(r, [])) < k for r, k in need.items()):
                continue
            total = sum(-x[0] for r, k in need.items() for x in by_role[r][:k])
            if choice is None or total > choice[0]:
                choice = (total, i, need)
        if choice:
            total, i, need = choice
            best[day] = (f"{reports.FORMATIONS[i][0]}-{reports.FORMATIONS[i][1]}-{reports.FORMATIONS[i][2]}",
                         total, sorted((r, x[1]) for r, k in need.items() for x in by_role[r][:k]))
    return best


def test_best_eleven_matches_enumeration(spark):
    rng = random.Random(11)
    rows = []
    for day in range(1, 6):
        counts = {"G": 2, "D": rng.randint(3, 7), "M": rng.randint(3, 7), "A": rng.randint(1, 4)}
        if day == 5:
            counts["D"] = 2   # too few defenders: no valid eleven that day
        pid = 0
        for role, n in counts.items():
            for _ in range(n):
                pid += 1
                rows.append((f"S23M{day:02d}", 1000 * day + pid, "AAA", role, rng.choice([550, 600, 650, 700, 900])))
    keys = "match_day_id string, player_id long, team_id string"
    pm = spark.createDataFrame([(d, p, t, fg / 100.0 - 6.0) for d, p, t, _, fg in rows],
                               f"{keys}, fanta_bonus_total double")
    pg = spark.createDataFrame([(d, p, t, "FPI", 6.0) for d, p, t, _, _ in rows], f"{keys}, data_source_id string, grade double")
    roles = spark.createDataFrame([(d, p, t, r) for d, p, t, r, _ in rows], f"{keys}, role string")
    got = {}
    for r in reports.best_eleven(pm, pg, roles).collect():
        got.setdefault(r.match_day_id, (r.formation, round(r.total_fanta_grade * 100), []))[2].append((r.role, r.player_id))
    got = {d: (f, t, sorted(ps)) for d, (f, t, ps) in got.items()}
    assert got == _brute(rows)
    assert "S23M05" not in got
