"""How strong the teams of a season are, judged by whom they met.

Matches are summed up per pair of teams first. What a task then gets is one season's pairs, whose number is bounded
by the league, not by the matches or loads behind them.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Seasons are solved in Python workers; ship this module with the task so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAMPING = 0.85


def _completed(matches: DataFrame) -> DataFrame:
    return matches.filter("status = 'completed'").withColumn("season_id", F.substring("match_day_id", 1, 3))


def expected_goals(matches: DataFrame) -> DataFrame:
    """The goals that either side of each completed match was to be expected to score.

    Goals follow a Poisson distribution with mean attack times the opponent's defence, and times a common factor at home. Each season is fitted
    by maximum likelihood, so that expected and actual goals agree in total for every team and for the home sides.
    """
    played = _completed(matches)
    pairs = played.groupBy("season_id", "home_team_id", "away_team_id").agg(
        F.count("*").alias("games"), F.sum("home_goals").alias("home_goals"), F.sum("away_goals").alias("away_goals")
    )
    fitted = pairs.groupBy("season_id").applyInPandas(
        _fit_season, "season_id string, home_team_id string, away_team_id string, expected_home double, expected_away double"
    )
    return played.join(fitted, ["season_id", "home_team_id", "away_team_id"]).select(
        "match_day_id", "home_team_id", "away_team_id", "home_goals", "away_goals", "expected_home", "expected_away"
    )


def _fit_season(pairs: pd.DataFrame) -> pd.DataFrame:
    """Newton's method on the logarithms of attack, defence and home factor.

    A team that never scores has an attack of zero, whose logarithm falls by about one in each step; its means
    converge all the same. The equations of a step are solved without their matrix, whose size is the square of the number of teams.
    """
    teams, codes = np.unique(np.concatenate([pairs.home_team_id, pairs.away_team_id]).astype(str), return_inverse=True)
    n, (home, away) = len(teams), np.split(codes, 2)
    # Away sides take a last parameter that is held at zero in place of the home factor.
    at_home, at_away = np.full(len(home), 2 * n), np.full(len(home), 2 * n + 1)
    used = np.stack([np.r_[home, away], n + np.r_[away, home], np.r_[at_home, at_away]])
    games = np.tile(pairs.games.to_numpy(float), 2)
    goals = np.r_[pairs.home_goals, pairs.away_goals].astype(float)
    size = 2 * n + 2

    def loss(logs):
        rates = logs[used].sum(axis=0)
        return (games * np.exp(rates)).sum() - (goals * rates).sum()

    logs = np.zeros(size)
    logs[:n] = np.log(max(goals.sum(), 1e-9) / games.sum())
    means = np.exp(logs[used].sum(axis=0))
    for _ in range(500):
        expected = games * means

        def by_parameter(values):
            return sum(np.bincount(a, values, size) for a in used)[:-1]

        # Attack and defence can trade a common factor; the small ridge picks one of these equal solutions.
        def curve(step):
            return by_parameter(expected * np.append(step, 0)[used].sum(axis=0)) + 1e-9 * step

        step = np.append(_conjugate_gradients(curve, by_parameter(expected) + 1e-9, by_parameter(goals - expected)), 0)
        now, share = loss(logs), 1.0
        while not loss(logs + share * step) <= now + 1e-9 * (1 + abs(now)) and share > 1e-9:
            share /= 2
        logs = logs + share * step
        before, means = means, np.exp(logs[used].sum(axis=0))
        if np.abs(means - before).max() < 1e-8:
            break
    expected_home, expected_away = np.split(means, 2)
    return pairs[["season_id", "home_team_id", "away_team_id"]].assign(expected_home=expected_home, expected_away=expected_away)


def _conjugate_gradients(multiply: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve a symmetric positive system that is known by its products and its diagonal."""
    found, rest = np.zeros(len(right)), right.copy()
    way = rest / diagonal
    size = start = rest @ way
    for _ in range(10 * len(right)):
        if size <= 1e-24 * start:
            break
        product = multiply(way)
        length = size / (way @ product)
        found += length * way
        rest -= length * product
        scaled = rest / diagonal
        size, before = rest @ scaled, size
        way = scaled + size / before * way
    return found


def schedule_strength(matches: DataFrame) -> DataFrame:
    """How strong each team's opponents of a season were so far.

    A team is strong if strong teams lost points to it: each passes 85 % of its strength on to its opponents, in shares of the points
    that it left them (3 for a defeat, 1 for a draw), or equally to all teams if it left none. Strengths average 1.
    ``schedule`` is the mean strength of a team's opponents over its matches.
    """
    home, away = F.col("home_goals"), F.col("away_goals")
    left_by_home = F.when(home < away, 3).when(home == away, 1).otherwise(0)
    left_by_away = F.when(home > away, 3).when(home == away, 1).otherwise(0)
    sides = _completed(matches).select("season_id", F.explode(F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("away_team_id").alias("opponent_id"), left_by_home.alias("points")),
        F.struct(F.col("away_team_id").alias("team_id"), F.col("home_team_id").alias("opponent_id"), left_by_away.alias("points")),
    )).alias("side")).select("season_id", "side.*")
    met = sides.groupBy("season_id", "team_id", "opponent_id").agg(F.count("*").alias("matches"), F.sum("points").alias("points"))
    return met.groupBy("season_id").applyInPandas(
        _rank_season, "season_id string, team_id string, matches bigint, strength double, schedule double"
    )


def _rank_season(met: pd.DataFrame) -> pd.DataFrame:
    """Power iteration; every pass leaves 85 % of the error at most."""
    teams, team = np.unique(met.team_id.to_numpy(str), return_inverse=True)
    opponent = np.searchsorted(teams, met.opponent_id.to_numpy(str))
    n, points, matches = len(teams), met.points.to_numpy(float), met.matches.to_numpy()
    left = np.bincount(team, points, n)
    share = points / np.where(left > 0, left, 1)[team]
    strength, moved = np.ones(n), 1.0
    while moved > 1e-13:
        passed_on = np.bincount(opponent, strength[team] * share, n) + strength[left == 0].sum() / n
        before, strength = strength, 1 - DAMPING + DAMPING * passed_on
        strength *= n / strength.sum()
        moved = np.abs(strength - before).max()
    played = np.bincount(team, matches, n)
    schedule = np.bincount(team, strength[opponent] * matches, n) / played
    return pd.DataFrame({
        "season_id": met.season_id.iloc[0], "team_id": teams, "matches": played.astype(np.int64), "strength": strength, "schedule": schedule,
    })
