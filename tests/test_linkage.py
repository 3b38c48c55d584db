"""Player linkage: exact passes, the partial name score and the greedy fuzzy pass."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from pitchline.operators import linkage


def _lcs_table(a: str, b: str) -> int:
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            table[i][j] = table[i - 1][j - 1] + 1 if a[i - 1] == b[j - 1] else max(table[i - 1][j], table[i][j - 1])
    return table[-1][-1]


def _brute_score(x: str, y: str) -> int:
    """The score's definition, enumerated: shorter name against every window of the longer one."""
    if not x or not y:
        return 0
    pairs = [(x, y)] if len(x) < len(y) else [(y, x)] if len(y) < len(x) else [(x, y), (y, x)]
    best = 0.0
    for a, b in pairs:
        la = len(a)
        windows = [b[i:i + la] for i in range(len(b) - la + 1)]
        windows += [b[:k] for k in range(1, la)] + [b[len(b) - k:] for k in range(1, la)]
        for w in windows:
            best = max(best, 200.0 * _lcs_table(a, w) / (la + len(w)))
    return int(round(best))


def test_known_scores():
    assert linkage.partial_score("vlahovic", "vlahovic d.") == 100
    assert linkage.partial_score("abc", "xyz") == 0
    assert linkage.partial_score("", "abc") == 0


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="abcde .'", min_size=0, max_size=9), st.text(alphabet="abcde .'", min_size=0, max_size=12))
def test_score_equals_its_definition(x, y):
    assert linkage.partial_score(x, y) == _brute_score(x, y)


def _brute_greedy(fm: list[tuple[int, str]], fpi: list[tuple[int, str]]) -> list[tuple[int, int, int]]:
    free = sorted(fpi)
    links = []
    for code_fm, name in sorted(fm):
        scored = [(-_brute_score(name, n), code) for code, n in free]
        if not scored:
            break
        neg, code = min(scored)
        if -neg >= 80:
            links.append((code, code_fm, -neg))
            free = [p for p in free if p[0] != code]
    return links


def test_fuzzy_pass_matches_sequential_greedy(spark):
    rng = random.Random(7)
    base = ["rossi", "bianchi", "verdi", "esposito", "romano", "colombo", "ricci", "marino"]
    fpi_rows, fm_rows, expected = [], [], []
    for t, team in enumerate(["AAA", "BBB", "CCC"]):
        fpi = [(100 * t + i, rng.choice(base) + rng.choice(["", " a.", " b."])) for i in range(6)]
        fm = [(1000 * (t + 1) + i, rng.choice(base) + rng.choice(["", " c.", "x"])) for i in range(5)]
        fpi_rows += [(team, c, n) for c, n in fpi]
        fm_rows += [(team, c, n) for c, n in fm]
        expected += [(team, *link) for link in _brute_greedy(fm, fpi)]
    fm_rows.append(("DDD", 9999, "nobody"))
    fpi_df = spark.createDataFrame(fpi_rows, "team_id string, code_fpi bigint, lname string")
    fm_df = spark.createDataFrame(fm_rows, "team_id string, code_fm bigint, lname string")
    got = sorted(tuple(r) for r in linkage.match_fuzzy(fpi_df, fm_df).collect())
    assert got == sorted(expected)


def test_exact_passes_prefer_same_role_and_pair_in_code_order(spark):
    # Made-up players: FM 11 and 12 share a name with FPI 1 (same role) and 2 (other role).
    fpi = spark.createDataFrame(
        [("AAA", 1, "rossi", "D"), ("AAA", 2, "rossi", "M"), ("AAA", 3, "verdi", "A"), ("AAA", 4, "verdi", "A")],
        "team_id string, code_fpi bigint, lname string, role string")
    fm = spark.createDataFrame(
        [("AAA", 12, "rossi", "D"), ("AAA", 11, "rossi", "A"), ("AAA", 13, "verdi", "A")],
        "team_id string, code_fm bigint, lname string, role string")
    first, second, third = linkage.link_passes(fpi, fm)
    assert sorted(tuple(r) for r in first.collect()) == [("AAA", 1, 12), ("AAA", 3, 13)]
    assert sorted(tuple(r) for r in second.collect()) == [("AAA", 2, 11)]
    assert third.count() == 0
