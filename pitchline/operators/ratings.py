"""Elo ratings of all teams after each date on which they played."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START, GAIN, SCALE = 1500.0, 20.0, 400.0
PASSES_PER_JOB = 6
SETTLED = 1e-10


def team_ratings(matches: DataFrame, write: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Rate the teams of completed matches.

    A rating depends on those of all opponents before, which would ask for one job per date. Instead all matches are
    rated at once, again and again, each time with the ratings that the last pass gave. After ``n`` passes the first ``n``
    dates are final, and since a rating moves the next ones by a few hundredths only, the rest settles
    far sooner. Ratings are sums per team, so tasks hold one team's history at most. ``write`` stores a table under a name and reads it back.
    """
    home, away = F.col("home_goals"), F.col("away_goals")
    result = F.when(home > away, 1.0).when(home < away, 0.0).otherwise(0.5)
    played = matches.filter("status = 'completed'").select(
        "match_day_id", "home_team_id", "away_team_id", "date", result.alias("result"), F.lit(0.0).alias("gain"), F.lit(0.0).alias("moved")
    )
    jobs = 0
    while True:
        for _ in range(PASSES_PER_JOB):
            played = _rated_again(played)
        played = write(played, f"ratings_pass_{jobs}")
        jobs += 1
        moved = played.agg(F.max("moved")).first()[0]
        if moved is None or moved < SETTLED:
            break
    days = _sides(played).groupBy("team_id", "date").agg(F.sum("change").alias("change"), F.count("*").alias("matches"))
    so_far = Window.partitionBy("team_id").orderBy("date")
    return days.select("team_id", "date", (START + F.sum("change").over(so_far)).alias("rating"), F.sum("matches").over(so_far).alias("matches"))


def _sides(played: DataFrame) -> DataFrame:
    """Two rows per match, one for each team, with what it gains."""
    side = F.explode(F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("gain").alias("change"), F.lit(True).alias("at_home")),
        F.struct(F.col("away_team_id").alias("team_id"), (-F.col("gain")).alias("change"), F.lit(False).alias("at_home")),
    ))
    return played.select("*", side.alias("side")).select("*", "side.*").drop("side")


def _rated_again(played: DataFrame) -> DataFrame:
    """One pass: every team's rating before each date by the gains so far, and the gains that follow from it."""
    earlier = Window.partitionBy("team_id").orderBy(F.unix_date("date")).rangeBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("change").over(earlier), F.lit(0.0))
    met = (
        _sides(played).withColumn("before", before)
        .groupBy("match_day_id", "home_team_id", "away_team_id", "date", "result", "gain")
        .agg(F.sum(F.when(F.col("at_home"), F.col("before")).otherwise(-F.col("before"))).alias("lead"))
    )
    gain = GAIN * (F.col("result") - 1 / (1 + F.pow(F.lit(10.0), -F.col("lead") / SCALE)))
    return met.select(
        "match_day_id", "home_team_id", "away_team_id", "date", "result", gain.alias("gain"), F.abs(gain - F.col("gain")).alias("moved")
    )
