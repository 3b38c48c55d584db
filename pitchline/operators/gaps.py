"""Gap detection: what is missing or may still change, as work lists for the next fetch.

Every list is a DataFrame. One-row intermediate results (the current season, the earliest
year to refresh) are joined back with a broadcast of exactly one row, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchline.functions.columns import season_tag


def current_season(seasons: DataFrame) -> DataFrame:
    """The earliest season (by start year) that is ongoing or upcoming; one row, NULL if none."""
    open_seasons = seasons.filter(F.col("status").isin("ongoing", "upcoming"))
    return open_seasons.agg(F.min(F.struct("year_start", "season_id")).alias("_s")).select(
        F.col("_s.season_id").alias("season_id")
    )


def earliest_year_to_refresh(seasons: DataFrame, days: DataFrame, weights: DataFrame) -> DataFrame:
    """One row with the smallest start year of a season that is ongoing or has no staged day.

    With no season at all, the ``include_seasons_from_year`` parameter; with seasons but none
    ongoing, NULL.
    """
    staged_years = days.select(F.col("season_year_start").alias("year_start")).distinct().withColumn("_staged", F.lit(True))
    candidates = seasons.join(staged_years, "year_start", "left")
    stats = candidates.agg(
        F.count("*").alias("_n"),
        F.min(F.when((F.col("status") == "ongoing") | F.col("_staged").isNull(), F.col("year_start"))).alias("_min"),
    )
    start = weights.agg(
        F.max(F.when(F.col("key") == "include_seasons_from_year", F.col("value"))).cast("int").alias("_from")
    )
    return stats.crossJoin(start).select(
        F.when(F.col("_n") == 0, F.col("_from")).otherwise(F.col("_min")).alias("earliest_year")
    )


def pending_seasons(listed: DataFrame, seasons: DataFrame, days: DataFrame, weights: DataFrame) -> DataFrame:
    """Listed seasons (year, code, position on the page) from the earliest year to refresh on."""
    e = earliest_year_to_refresh(seasons, days, weights)
    return listed.join(F.broadcast(e), F.col("season_year_start") >= F.col("earliest_year"), "inner").select(
        "season_year_start", "season_code", "position"
    )


def pending_match_days(match_days: DataFrame, matches: DataFrame, limit: int = 380) -> DataFrame:
    """Ongoing days, and completed days with no staged match; each once, by id, the first ``limit``."""
    staged = matches.select("match_day_id").distinct().withColumn("_staged", F.lit(True))
    d = match_days.join(staged, "match_day_id", "left")
    pending = d.filter((F.col("status") == "ongoing") | ((F.col("status") == "completed") & F.col("_staged").isNull()))
    one_each = pending.groupBy("match_day_id").agg(F.min("code_serie_a_api").alias("code_serie_a_api"))
    return one_each.orderBy("match_day_id").limit(limit)


def pending_price_seasons(seasons: DataFrame, snapshots: DataFrame, from_year: int = 2015, limit: int = 37) -> DataFrame:
    """Seasons from ``from_year`` not completed or with no price snapshot; newest first."""
    priced = snapshots.select("season_id").distinct().withColumn("_priced", F.lit(True))
    s = seasons.filter(F.col("year_start") >= from_year).join(priced, "season_id", "left")
    pending = s.filter((F.col("status") != "completed") | F.col("_priced").isNull())
    return (
        pending.select("year_start", "season_id", season_tag("year_start").alias("season_tag"))
        .orderBy(F.desc("year_start"), "season_id")
        .limit(limit)
    )


def grade_day_counts(match_days: DataFrame, seasons: DataFrame, grades: DataFrame, from_year: int) -> DataFrame:
    """Completed days of seasons from ``from_year`` with distinct teams, players and rows graded.

    Grades are aggregated per day before the join, so the large side is reduced by a
    map-side combine; a day with no grades gets zeros.
    """
    per_day = grades.groupBy("match_day_id").agg(
        F.count_distinct("team_name").alias("teams"),
        F.count_distinct("code_fpi").alias("players"),
        F.count("*").alias("rows"),
    )
    days = match_days.filter(F.col("status") == "completed").join(
        seasons.select("season_id", "year_start"), "season_id"
    ).filter(F.col("year_start") >= from_year)
    joined = days.join(per_day, "match_day_id", "left")
    return joined.select(
        "match_day_id", "year_start", "number",
        F.coalesce("teams", F.lit(0)).cast("long").alias("teams"),
        F.coalesce("players", F.lit(0)).cast("long").alias("players"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
    )


def incomplete_grade_days(
    match_days: DataFrame,
    seasons: DataFrame,
    grades: DataFrame,
    from_year: int = 2015,
    min_teams: int = 20,
    min_players: int = 240,
    limit: int = 1,
) -> DataFrame:
    """Completed days whose grades look incomplete; newest season first, then day number."""
    counts = grade_day_counts(match_days, seasons, grades, from_year)
    bad = counts.filter((F.col("teams") < min_teams) | (F.col("players") < min_players))
    return (
        bad.select("year_start", "number", "match_day_id", season_tag("year_start").alias("season_tag"),
                   "teams", "players")
        .orderBy(F.desc("year_start"), "number", "match_day_id")
        .limit(limit)
    )


def grade_day_coverage(match_days: DataFrame, seasons: DataFrame, grades: DataFrame, from_year: int = 2015) -> DataFrame:
    """Per completed day from ``from_year``: distinct teams, distinct players and rows graded."""
    return grade_day_counts(match_days, seasons, grades, from_year).select("match_day_id", "teams", "players", "rows")


def landing_worklist(
    seasons_list: DataFrame, days_list: DataFrame, price_list: DataFrame, grade_list: DataFrame
) -> DataFrame:
    """The four work lists as (feed, item, rank), rank = position in the list's own order.

    Every list is short (bounded by its limit or by one page's season list), so ranking each
    in a single window partition is cheap.
    """
    parts = [
        seasons_list.select(F.lit("season").alias("feed"), F.col("season_code").cast("string").alias("item"),
                            F.row_number().over(Window.orderBy("position", "season_code")).alias("rank")),
        days_list.select(F.lit("match_day").alias("feed"), F.col("match_day_id").alias("item"),
                         F.row_number().over(Window.orderBy("match_day_id")).alias("rank")),
        price_list.select(F.lit("prices").alias("feed"), F.col("season_id").alias("item"),
                          F.row_number().over(Window.orderBy(F.desc("year_start"), "season_id")).alias("rank")),
        grade_list.select(F.lit("grades").alias("feed"), F.col("match_day_id").alias("item"),
                          F.row_number().over(Window.orderBy(F.desc("year_start"), "number", "match_day_id")).alias("rank")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("feed", "item", F.col("rank").cast("int"))
