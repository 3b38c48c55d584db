"""What the price list said about a player on the day of a match."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def valid_listings(snapshots: DataFrame) -> DataFrame:
    """Every listing of a player in a season with the time at which the next one replaces it (``until``, null for the newest)."""
    next_load = F.lead("load_ts").over(Window.partitionBy("season_id", "code_fpi").orderBy("load_ts"))
    return snapshots.withColumn("until", next_load)


def listed_at_match(appearances: DataFrame, matches: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join each appearance with the player's newest listing before the day of the match.

    The date is that of the team's first match of the match day, or of the day's first match where the team has none. Player and
    season are equal on both sides of the join, and of a season's listings exactly one is valid at a time, so no
    appearance meets more than the few loads of its own season. Without a date or an earlier listing the columns stay null.
    """
    team = F.explode(F.array("home_team_id", "away_team_id")).alias("team_id")
    by_team = matches.select("match_day_id", "date", team).groupBy("match_day_id", "team_id").agg(F.min("date").alias("own"))
    by_day = matches.groupBy("match_day_id").agg(F.min("date").alias("first"))
    dated = (
        appearances.select("match_day_id", "player_id", "team_id")
        .join(by_team, ["match_day_id", "team_id"], "left")
        .join(by_day, "match_day_id", "left")
        .select("match_day_id", "player_id", "team_id", F.coalesce("own", "first").alias("date"))
    )
    listed = valid_listings(snapshots).select(
        "season_id", "code_fpi", "load_ts", "until", "price_current", F.col("role").alias("listed_role"), F.col("team_id").alias("listed_team_id")
    )
    start = F.col("date").cast("timestamp_ntz")
    valid = (
        (F.col("player_id") == F.col("code_fpi")) & (F.left("match_day_id", F.lit(3)) == F.col("season_id"))
        & (F.col("load_ts").cast("timestamp_ntz") < start) & (F.col("until").isNull() | (F.col("until").cast("timestamp_ntz") >= start))
    )
    return dated.join(listed, valid, "left").select(
        "match_day_id", "player_id", "team_id", "date", "load_ts", "price_current", "listed_role", "listed_team_id"
    )
