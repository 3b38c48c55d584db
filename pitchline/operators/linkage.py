"""Linking second-provider (FM) players to price-list (FPI) players of the same team.

Three passes, each on what earlier passes left:

1. equal team, lower-cased name and role;
2. equal team and lower-cased name, any role;
3. per team, FM players in ascending code take turns picking the free FPI teammate with the
   best partial-name score, if it is at least 80 (greedy, ties to the lowest FPI code).

Passes 1 and 2 are equi-joins on (team, name[, role]) where each side is numbered in code
order inside its group, so extras on either side stay unlinked and no code is used twice.
Pass 3 is sequential within a team, so it runs once per team in a Python worker over the
small set of players the exact passes left (``cogroup`` + ``applyInPandas``).
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The fuzzy pass runs in Python workers; ship this module with the task so executors do not
# need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FUZZY_THRESHOLD = 80
LINK_SCHEMA = "team_id string, code_fpi bigint, code_fm bigint"
FUZZY_SCHEMA = "team_id string, code_fpi bigint, code_fm bigint, score int"


def season_rows(df: DataFrame, season: DataFrame) -> DataFrame:
    """Rows of the one-row ``season`` (column season_id) at that season's newest load_ts."""
    of_season = df.join(F.broadcast(season), "season_id", "left_semi")
    newest = of_season.agg(F.max("load_ts").alias("_newest"))
    return of_season.join(F.broadcast(newest), F.col("load_ts") == F.col("_newest"), "left_semi")


def fpi_side(snapshots: DataFrame, season: DataFrame) -> DataFrame:
    rows = season_rows(snapshots, season).filter(F.col("team_id").isNotNull())
    return rows.select("team_id", "code_fpi", F.lower("name").alias("lname"), "role", "name")


def fm_side(rosters: DataFrame, season: DataFrame) -> DataFrame:
    """FM players of the season's newest roster load; ``rosters`` holds rows with a team."""
    rows = season_rows(rosters, season)
    return rows.select("team_id", "code_fm", F.lower("name").alias("lname"), "role", "name", "value", "load_ts",
                       "season_id")


def _pair_in_code_order(fpi: DataFrame, fm: DataFrame, group: list[str]) -> DataFrame:
    a = fpi.select(*group, "code_fpi").withColumn(
        "_k", F.row_number().over(Window.partitionBy(*group).orderBy("code_fpi")))
    b = fm.select(*group, "code_fm").withColumn(
        "_k", F.row_number().over(Window.partitionBy(*group).orderBy("code_fm")))
    return a.join(b, [*group, "_k"], "inner").select("team_id", "code_fpi", "code_fm")


def match_name_role(fpi: DataFrame, fm: DataFrame) -> DataFrame:
    """Pass 1: equal team, lower-cased name and role."""
    return _pair_in_code_order(fpi, fm, ["team_id", "lname", "role"])


def match_name(fpi: DataFrame, fm: DataFrame) -> DataFrame:
    """Pass 2: equal team and lower-cased name, role ignored (callers pass the leftovers)."""
    return _pair_in_code_order(fpi, fm, ["team_id", "lname"])


def leftovers(fpi: DataFrame, fm: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (
        fpi.join(links.select("code_fpi"), "code_fpi", "left_anti"),
        fm.join(links.select("code_fm"), "code_fm", "left_anti"),
    )


def _lcs(a: str, b: str) -> int:
    """Longest common subsequence length (dynamic programming over one row)."""
    if not a or not b:
        return 0
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b, 1):
            cur.append(prev[j - 1] + 1 if ca == cb else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


def _best_window_ratio(a: str, b: str) -> float:
    """Best 200*LCS/(len(a)+len(w)) over windows w of b: every substring of len(a), plus
    b's prefixes and suffixes shorter than that. Requires len(a) <= len(b)."""
    la, lb = len(a), len(b)
    windows = [b[i:i + la] for i in range(lb - la + 1)]
    windows += [b[:k] for k in range(1, la)] + [b[lb - k:] for k in range(1, la)]
    best = 0.0
    for w in windows:
        lw = len(w)
        if 200.0 * min(la, lw) / (la + lw) <= best:
            continue
        best = max(best, 200.0 * _lcs(a, w) / (la + lw))
        if best == 100.0:
            break
    return best


def partial_score(x: str, y: str) -> int:
    """Partial similarity of two names, 0-100: the shorter name against the best-matching part
    of the longer one; names of equal length are tried both ways."""
    if not x or not y:
        return 0
    if len(x) < len(y):
        best = _best_window_ratio(x, y)
    elif len(y) < len(x):
        best = _best_window_ratio(y, x)
    else:
        best = max(_best_window_ratio(x, y), _best_window_ratio(y, x))
    return int(round(best))


def greedy_team_links(fm: pd.DataFrame, fpi: pd.DataFrame) -> pd.DataFrame:
    """One team's fuzzy pass: FM players in ascending code each take the best free FPI player."""
    empty = pd.DataFrame({"team_id": pd.Series(dtype="object"), "code_fpi": pd.Series(dtype="int64"),
                          "code_fm": pd.Series(dtype="int64"), "score": pd.Series(dtype="int32")})
    if fm.empty or fpi.empty:
        return empty
    team = fm["team_id"].iloc[0]
    free = sorted(zip(fpi["code_fpi"].tolist(), fpi["lname"].tolist()))
    out = []
    for code_fm, lname in sorted(zip(fm["code_fm"].tolist(), fm["lname"].tolist())):
        best_code, best_score, best_i = None, -1, -1
        for i, (code_fpi, fpi_name) in enumerate(free):
            s = partial_score(lname, fpi_name)
            if s > best_score:
                best_code, best_score, best_i = code_fpi, s, i
        if best_code is not None and best_score >= FUZZY_THRESHOLD:
            out.append((team, best_code, code_fm, best_score))
            free.pop(best_i)
            if not free:
                break
    if not out:
        return empty
    return pd.DataFrame(out, columns=["team_id", "code_fpi", "code_fm", "score"]).astype(
        {"code_fpi": "int64", "code_fm": "int64", "score": "int32"})


def match_fuzzy(fpi: DataFrame, fm: DataFrame) -> DataFrame:
    """Pass 3 on the leftovers: greedy best partial score per team, at least 80."""
    left = fm.select("team_id", "code_fm", "lname")
    right = fpi.select("team_id", "code_fpi", "lname")
    return left.groupBy("team_id").cogroup(right.groupBy("team_id")).applyInPandas(greedy_team_links, FUZZY_SCHEMA)


def link_passes(fpi: DataFrame, fm: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(pass 1 links, pass 2 links, pass 3 links with scores)."""
    first = match_name_role(fpi, fm)
    fpi1, fm1 = leftovers(fpi, fm, first)
    second = match_name(fpi1, fm1)
    fpi2, fm2 = leftovers(fpi1, fm1, second)
    third = match_fuzzy(fpi2, fm2)
    return first, second, third


def link_players(fpi: DataFrame, fm: DataFrame, season: DataFrame) -> DataFrame:
    """All links of the season as (season_id, code_fpi, code_fm)."""
    first, second, third = link_passes(fpi, fm)
    links = first.unionByName(second).unionByName(third.drop("score"))
    return links.crossJoin(F.broadcast(season)).select("season_id", "code_fpi", "code_fm")


def merge_links(stored: DataFrame, current: DataFrame, season: DataFrame) -> DataFrame:
    """Keep stored links of other seasons; replace those of the current season."""
    others = stored.join(F.broadcast(season), "season_id", "left_anti")
    return others.unionByName(current.select(*stored.columns))


def unmatched_players(fm_valid: DataFrame, fm: DataFrame, links: DataFrame) -> DataFrame:
    """FM players of the linked snapshot that no pass linked, and that snapshot's team-less rows.

    ``fm_valid`` holds every valid roster row (team may be missing); ``fm`` the linkage input.
    """
    snapshot = fm.select("load_ts", "season_id").distinct()
    team_less = fm_valid.filter(F.col("team_id").isNull()).join(snapshot, ["load_ts", "season_id"], "left_semi")
    left = fm.join(links.select("code_fm"), "code_fm", "left_anti")
    cols = ["code_fm", "name", "team_id", "role"]
    return left.select(*cols).unionByName(team_less.select(*cols))
