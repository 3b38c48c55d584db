"""Reports on the goals of matches: when they fall, and whether the sources agree on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.operators.upsert import last_wins

GOAL_KINDS = ("goal", "penalty_goal", "own_goal")


def _side_goals(events: DataFrame, late_from: int) -> DataFrame:
    """Goals per match and side from the last word on every event, as one struct."""
    newest = last_wins(
        events.select("event_code", "ingest_seq", "row_pos", "match_code_serie_a_api", "team_id", "kind", "minute"),
        ["event_code"], ["ingest_seq", "row_pos"])
    minute = F.col("minute")
    return (
        newest.filter(F.col("kind").isin(*GOAL_KINDS))
        .groupBy("match_code_serie_a_api", "team_id")
        .agg(F.struct(
            F.count_if(~F.coalesce(minute.between(1, 90), F.lit(False))).alias("undated"),
            F.count("*").alias("all"),
            F.count_if(minute >= late_from).alias("late"),
            F.count_if(minute <= 45).alias("first"),
            F.count_if(minute > 45).alias("second"),
        ).alias("goals"))
    )


def timed_sides(matches: DataFrame, events: DataFrame, late_from: int = 76) -> DataFrame:
    """Both sides of every completed match whose goals all have a minute.

    Columns: ``season_id``, ``team_id``, and ``own`` and ``other``, the goals of the side and of its opponent
    (``all``, ``late``, ``first`` and ``second`` half). Scores come from the events alone, so a match without
    goal events ended 0-0.
    """
    goals = _side_goals(events, late_from)
    none = F.struct(*[F.lit(0).cast("long").alias(c) for c in ("undated", "all", "late", "first", "second")])
    played = matches.filter("status = 'completed'").select(
        F.substring("match_day_id", 1, 3).alias("season_id"), "match_code_serie_a_api", "home_team_id", "away_team_id")
    for side in ("home", "away"):
        played = played.join(
            goals.select("match_code_serie_a_api", F.col("team_id").alias(f"{side}_team_id"), F.col("goals").alias(side)),
            ["match_code_serie_a_api", f"{side}_team_id"], "left").withColumn(side, F.coalesce(side, none))
    sides = F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("home").alias("own"), F.col("away").alias("other")),
        F.struct(F.col("away_team_id").alias("team_id"), F.col("away").alias("own"), F.col("home").alias("other")))
    return played.filter("home.undated + away.undated = 0").select("season_id", F.explode(sides).alias("side")).select(
        "season_id", "side.*")


def _points(own: Column, other: Column) -> Column:
    return F.when(own > other, 3).when(own == other, 1).otherwise(0)


def late_goals(matches: DataFrame, events: DataFrame, from_minute: int = 76) -> DataFrame:
    """Per season and team, goals from ``from_minute`` on and the points they won or cost."""
    own, other = F.col("own"), F.col("other")
    gained = _points(own["all"], other["all"]) - _points(own["all"] - own["late"], other["all"] - other["late"])
    return timed_sides(matches, events, from_minute).groupBy("season_id", "team_id").agg(
        F.count("*").alias("matches"),
        F.sum("own.late").alias("late_for"),
        F.sum("other.late").alias("late_against"),
        F.sum(gained).alias("points_gained"),
    )


def half_form(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Per season, team and half, the record as if each half were a match of its own."""
    halves = F.array(*[
        F.struct(F.lit(n).alias("half"), F.col(f"own.{half}").alias("scored"), F.col(f"other.{half}").alias("conceded"))
        for n, half in ((1, "first"), (2, "second"))
    ])
    played = timed_sides(matches, events).select("season_id", "team_id", F.explode(halves).alias("h")).select(
        "season_id", "team_id", "h.*")
    return played.groupBy("season_id", "team_id", "half").agg(
        F.count("*").alias("matches"),
        F.count_if(F.col("scored") > F.col("conceded")).alias("won"),
        F.count_if(F.col("scored") == F.col("conceded")).alias("drawn"),
        F.count_if(F.col("scored") < F.col("conceded")).alias("lost"),
        F.sum("scored").alias("goals_for"),
        F.sum("conceded").alias("goals_against"),
    )


def reconcile_scores(matches: DataFrame, player_match: DataFrame) -> DataFrame:
    """Sides of completed matches whose score is not what the players are credited with.

    A side is credited with its own players' goals and the opponents' own goals. Match days without any grades are
    left out; on the others a match with an ungraded team is reported as ``no_grades``.
    """
    credits = player_match.groupBy("match_day_id", "team_id").agg(
        F.struct(F.sum("goals_scored").alias("scored"), F.sum("own_goals").alias("own")).alias("players"))
    played = matches.filter("status = 'completed'").select(
        "match_day_id", "home_team_id", "away_team_id", "home_goals", "away_goals"
    ).join(credits.select("match_day_id").distinct(), "match_day_id", "left_semi")
    for side in ("home", "away"):
        played = played.join(
            credits.select("match_day_id", F.col("team_id").alias(f"{side}_team_id"), F.col("players").alias(side)),
            ["match_day_id", f"{side}_team_id"], "left")
    sides = F.array(*[
        F.struct(
            F.lit(side).alias("side"), F.col(f"{side}_team_id").alias("team_id"), F.col(f"{side}_goals").alias("score"),
            (F.col(f"{side}.scored") + F.col(f"{other}.own")).alias("credited"))
        for side, other in (("home", "away"), ("away", "home"))
    ])
    ungraded = F.col("home").isNull() | F.col("away").isNull()
    return (
        played.select("match_day_id", "home_team_id", ungraded.alias("ungraded"), F.explode(sides).alias("s"))
        .select("match_day_id", "home_team_id", "s.*",
                F.when(F.col("ungraded"), "no_grades").when(F.col("s.score") != F.col("s.credited"), "differs").alias("finding"))
        .filter("finding is not null")
    )
