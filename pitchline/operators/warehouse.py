"""Dimensions and facts of the star schema, each one lazy DataFrame built from staged tables.

Dimension joins are left to Spark: dimensions are small, so the optimizer and adaptive query
execution broadcast them from measured sizes; nothing here forces a broadcast whose size is
not bounded by construction (the one-row bonus weights and the four data sources are).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.functions.columns import (
    ascii_upper,
    coach_id,
    match_day_id,
    match_day_label,
    season_id,
    season_label,
    team_id_from_name,
)
from pitchline.operators.upsert import last_wins

# Keys of the fantasy bonus weights, each multiplying one per-appearance counter.
BONUS_KEYS = [
    "bonus_goal", "bonus_assist", "bonus_own_goal", "bonus_penalty_save", "bonus_penalty_miss",
    "bonus_yellow_card", "bonus_red_card", "bonus_clean_sheet", "bonus_goal_conceded",
]

# The providers that grade and role facts refer to: id and display name.
DATA_SOURCES = [("FM", "Fantamaster"), ("FPI", "FantaCalcio.it"), ("ITA", "Italia"), ("ST", "Statistical")]

# Grade series of an appearance: provider id and the staged column holding its grade.
GRADE_SERIES = {"FPI": "fantacalcio_punto_it_grade", "ITA": "italia_grade", "ST": "statistical_grade"}

COUNTERS = ["goals_scored", "goals_conceded", "own_goals", "penalties_scored", "penalties_missed",
            "penalties_saved", "assists"]
FLAGS = ["yellow_card", "red_card", "subbed_in", "subbed_out"]


def dm_season(days: DataFrame) -> DataFrame:
    """One row per season: completed or upcoming only when every day is, else ongoing."""
    grouped = days.groupBy("season_code_serie_a_api", "season_year_start").agg(
        F.bool_and(F.col("status") == "completed").alias("_all_completed"),
        F.bool_and(F.col("status") == "upcoming").alias("_all_upcoming"),
    )
    year = F.col("season_year_start")
    return grouped.select(
        season_id(year).alias("season_id"),
        season_label(year).alias("display_name"),
        F.col("season_code_serie_a_api").alias("code_serie_a_api"),
        year.alias("year_start"),
        (year + 1).alias("year_end"),
        F.when(F.col("_all_completed"), "completed")
        .when(F.col("_all_upcoming"), "upcoming")
        .otherwise("ongoing").alias("status"),
    )


def dm_match_day(days: DataFrame, seasons: DataFrame) -> DataFrame:
    """One row per match day joined to its season on the season code."""
    s = seasons.select(
        F.col("season_id"), F.col("display_name").alias("_season_display"),
        F.col("code_serie_a_api").alias("season_code_serie_a_api"),
    )
    joined = days.join(s, "season_code_serie_a_api", "inner")
    return joined.select(
        match_day_id("season_id", "number").alias("match_day_id"),
        "season_id",
        match_day_label("_season_display", "number").alias("display_name"),
        "code_serie_a_api",
        "number",
        "status",
    )


def dm_team(matches: DataFrame) -> DataFrame:
    """Home teams only: ASCII upper-cased id and the smallest name seen for it."""
    return matches.groupBy(ascii_upper("home_team_id").alias("team_id")).agg(F.min("home_team_name").alias("name"))


def coaches(matches: DataFrame) -> DataFrame:
    """Distinct (code, name, surname) of home and away coaches with their 4+4 letter id."""
    sides = [
        matches.select(
            F.col(f"{side}_coach_code_serie_a_api").alias("code_serie_a_api"),
            F.col(f"{side}_coach_name").alias("name"),
            F.col(f"{side}_coach_surname").alias("surname"),
        )
        for side in ("home", "away")
    ]
    distinct = sides[0].unionByName(sides[1]).filter(F.col("name").isNotNull()).distinct()
    return distinct.withColumn("coach_id", coach_id("name", "surname"))


def dm_coach(matches: DataFrame) -> DataFrame:
    """One row per coach id; when coaches collide on an id the greatest (code, name, surname) stays."""
    c = coaches(matches)
    kept = c.groupBy("coach_id").agg(F.max(F.struct("code_serie_a_api", "name", "surname")).alias("_c"))
    return kept.select("coach_id", "_c.code_serie_a_api", "_c.name", "_c.surname")


def coach_key_collisions(matches: DataFrame) -> DataFrame:
    """Coaches that share a 4+4 letter id, and which of them the coach dimension keeps."""
    c = coaches(matches)
    per_id = c.groupBy("coach_id").agg(
        F.count("*").alias("_n"), F.max(F.struct("code_serie_a_api", "name", "surname")).alias("_kept")
    ).filter(F.col("_n") >= 2)
    joined = c.join(per_id, "coach_id", "inner")
    return joined.select(
        "coach_id", "code_serie_a_api", "name", "surname",
        (F.struct("code_serie_a_api", "name", "surname") == F.col("_kept")).alias("kept"),
    )


def _resolve_coach(side: str, coach_dim: DataFrame) -> DataFrame:
    return coach_dim.select(
        F.col("name").alias(f"{side}_coach_name"),
        F.col("surname").alias(f"{side}_coach_surname"),
        F.col("coach_id").alias(f"{side}_coach_id"),
    )


def ft_match(matches: DataFrame, coach_dim: DataFrame, how: str = "inner") -> DataFrame:
    """Match fact: both coach ids resolved by (name, surname); unresolved matches drop out, or
    with ``how="left"`` stay without the id."""
    joined = matches.join(_resolve_coach("home", coach_dim), ["home_coach_name", "home_coach_surname"], how).join(
        _resolve_coach("away", coach_dim), ["away_coach_name", "away_coach_surname"], how
    )
    return joined.select(
        "match_day_id", "home_team_id", "away_team_id", "home_coach_id", "away_coach_id",
        F.col("match_code_serie_a_api").alias("code_serie_a_api"),
        "home_goals", "home_penalty_goals", "home_schema", "away_goals", "away_penalty_goals", "away_schema",
        "status", "date", "time", "time_zone", "duration_minutes",
    )


def skipped_matches(matches: DataFrame, coach_dim: DataFrame) -> DataFrame:
    """Staged matches the match fact loses, and which coach side failed to resolve."""
    flags = []
    for side in ("home", "away"):
        found = coach_dim.select(
            F.col("name").alias(f"{side}_coach_name"), F.col("surname").alias(f"{side}_coach_surname"),
            F.lit(True).alias(f"_{side}_found"),
        )
        flags.append((side, found))
    m = matches.select("match_day_id", "home_team_id", "home_coach_name", "home_coach_surname",
                       "away_coach_name", "away_coach_surname")
    for side, found in flags:
        m = m.join(found, [f"{side}_coach_name", f"{side}_coach_surname"], "left")
    home_missing = F.col("_home_found").isNull()
    away_missing = F.col("_away_found").isNull()
    return m.filter(home_missing | away_missing).select(
        "match_day_id", "home_team_id",
        F.when(home_missing & away_missing, "both").when(home_missing, "home").otherwise("away").alias("missing_side"),
    )


def bonus_weights_row(weights: DataFrame) -> DataFrame:
    """The nine bonus weights as one row; a missing weight fails the job when it is used.

    A global aggregate always yields exactly one row, so the cross join below can never
    silently empty the fact table.
    """
    row = weights.agg(*[F.max(F.when(F.col("key") == k, F.col("value"))).alias(k) for k in BONUS_KEYS])
    return row.select(*[
        F.coalesce(F.col(k), F.raise_error(F.lit(f"bonus weight {k} is missing")).cast("double")).alias(k)
        for k in BONUS_KEYS
    ])


APPEARANCE_KEY = ["match_day_id", "player_id", "team_id"]


def appearances(grades: DataFrame) -> DataFrame:
    """Staged grades keyed by (match_day_id, player_id, team_id); the greatest team_name wins."""
    keyed = grades.withColumn("player_id", F.col("code_fpi")).withColumn("team_id", team_id_from_name("team_name"))
    return last_wins(keyed, APPEARANCE_KEY, ["team_name"])


def appearances_from_batches(valid_rows: DataFrame) -> DataFrame:
    """Appearances straight from the valid extracted batches, in one aggregation.

    Staging keeps the newest (ingest_seq, row_pos) per (day, team name, code), and an
    appearance keeps the greatest team name per (day, code, team id). Both choices are one
    ``max`` over (team_name, ingest_seq, row_pos, ...) per appearance key, so the two merges
    collapse into a single shuffle with the same winners.
    """
    keyed = (valid_rows.withColumn("player_id", F.col("code_fpi"))
             .withColumn("team_id", team_id_from_name("team_name")))
    merged = last_wins(keyed, APPEARANCE_KEY, ["team_name", "ingest_seq", "row_pos"])
    return merged.drop("row_pos")


def ft_player_match(grades: DataFrame, weights: DataFrame, apps: DataFrame | None = None) -> DataFrame:
    """One row per appearance with counters, flags and the weighted fantasy bonus.

    ``apps`` can pass appearances already built (see ``appearances_from_batches``).
    """
    apps = appearances(grades) if apps is None else apps
    w = bonus_weights_row(weights)
    keeper = F.col("role") == "G"
    bonus = (
        F.col("bonus_goal") * F.col("goals_scored")
        + F.col("bonus_assist") * F.col("assists")
        + F.col("bonus_own_goal") * F.col("own_goals")
        + F.col("bonus_penalty_save") * F.col("penalties_saved")
        + F.col("bonus_penalty_miss") * F.col("penalties_missed")
        + F.col("bonus_yellow_card") * F.col("yellow_card")
        + F.col("bonus_red_card") * F.col("red_card")
        + F.col("bonus_clean_sheet") * F.when(keeper & (F.col("goals_conceded") == 0), 1).otherwise(0)
        + F.col("bonus_goal_conceded") * F.when(keeper, F.col("goals_conceded")).otherwise(0)
    )
    return apps.crossJoin(F.broadcast(w)).select(
        "match_day_id", "player_id", "team_id", *COUNTERS, *FLAGS, bonus.cast("double").alias("fanta_bonus_total")
    )


def ft_player_grade(grades: DataFrame, apps: DataFrame | None = None) -> DataFrame:
    """Each appearance's three grade series as one row per provider (FPI, ITA, ST)."""
    apps = appearances(grades) if apps is None else apps
    wide = apps.select("match_day_id", "player_id", "team_id",
                       *[F.col(c).alias(src) for src, c in GRADE_SERIES.items()])
    return wide.unpivot(["match_day_id", "player_id", "team_id"], list(GRADE_SERIES), "data_source_id", "grade")


def dm_data_source(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(DATA_SOURCES, "data_source_id string, name string")


def dm_player(grades: DataFrame, snapshots: DataFrame, match_days: DataFrame, seasons: DataFrame) -> DataFrame:
    """Player names: the newest price-list name if the code was ever listed, else the name on the
    latest graded match day (season year, then day number). Ties go to the greatest name.

    One aggregation keyed by player over both sources; the day dimension joined to the grades
    is small and is broadcast by the optimizer from its measured size.
    """
    from_prices = snapshots.select(
        F.col("code_fpi").alias("player_id"), F.lit(1).alias("_source"), F.col("load_ts").alias("_ts"),
        F.lit(None).cast("int").alias("_year"), F.lit(None).cast("int").alias("_number"), "name",
    )
    days = match_days.join(seasons.select("season_id", "year_start"), "season_id").select(
        "match_day_id", F.col("year_start").alias("_year"), F.col("number").alias("_number"))
    from_grades = grades.join(days, "match_day_id", "left").select(
        F.col("code_fpi").alias("player_id"), F.lit(0).alias("_source"),
        F.lit(None).cast("timestamp_ntz").alias("_ts"), "_year", "_number", "name",
    )
    both = from_prices.unionByName(from_grades)
    best = both.groupBy("player_id").agg(F.max(F.struct("_source", "_ts", "_year", "_number", "name")).alias("_b"))
    return best.select("player_id", F.col("_b.name").alias("name"))


def ft_player_role(
    grades: DataFrame, match_days: DataFrame, snapshots: DataFrame, rosters: DataFrame
) -> DataFrame:
    """Role per player, season and provider.

    FPI: the latest price snapshot's role for the season if the code is listed there, else the
    role on the code's latest graded match day of that season. FM: the newest roster row.
    """
    latest = snapshots.join(
        F.broadcast(snapshots.agg(F.max("load_ts").alias("_newest"))),
        F.col("load_ts") == F.col("_newest"), "left_semi",
    )
    from_prices = latest.select(
        F.col("code_fpi").alias("player_id"), "season_id", F.lit(1).alias("_source"),
        F.lit(0).alias("_number"), "role",
    )
    days = match_days.select("match_day_id", "season_id", "number")
    from_grades = grades.join(days, "match_day_id", "inner").select(
        F.col("code_fpi").alias("player_id"), "season_id", F.lit(0).alias("_source"),
        F.col("number").alias("_number"), "role",
    )
    fpi = (
        from_prices.unionByName(from_grades)
        .groupBy("player_id", "season_id")
        .agg(F.max(F.struct("_source", "_number", "role")).alias("_b"))
        .select("player_id", "season_id", F.lit("FPI").alias("data_source_id"), F.col("_b.role").alias("role"))
    )
    fm = (
        rosters.groupBy(F.col("code_fm").alias("player_id"), "season_id")
        .agg(F.max(F.struct("load_ts", "role")).alias("_b"))
        .select("player_id", "season_id", F.lit("FM").alias("data_source_id"), F.col("_b.role").alias("role"))
    )
    return fpi.unionByName(fm)


def team_id_mismatches(grades: DataFrame, teams: DataFrame) -> DataFrame:
    """Team names in grades whose derived 3-letter id is not a known team."""
    per_name = grades.groupBy("team_name").agg(F.count("*").alias("rows"))
    derived = per_name.withColumn("derived_id", team_id_from_name("team_name"))
    known = teams.select(F.col("team_id").alias("derived_id"))
    return derived.join(known, "derived_id", "left_anti").select("team_name", "derived_id", "rows")
