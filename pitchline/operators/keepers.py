"""Goalkeepers whose good days fill each other's bad ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keeper_pairs(scores: DataFrame) -> DataFrame:
    """Every keeper's best partner, if the higher score of the two counts on each match day.

    ``scores`` has ``player_id``, ``match_day_id`` and ``score``, one row per appearance. The points of a pair are those of both keepers less
    the lower score of each day that they share, so only keepers who meet on a day are joined. Of the others just the
    strongest can matter: a keeper who shares days with ``n`` others finds them among the best ``n + 2`` of all.
    """
    # Exact decimals, so that sums can be compared and rounded.
    daily = scores.groupBy("player_id", "match_day_id").agg(F.max(F.col("score").cast("decimal(20,6)")).alias("score"))
    own = daily.groupBy("player_id").agg(F.sum("score").alias("own"), F.count("*").alias("days"))
    partner = daily.select(F.col("player_id").alias("partner_id"), "match_day_id", F.col("score").alias("theirs"))
    shared = (
        daily.join(partner, "match_day_id").filter("player_id != partner_id")
        .groupBy("player_id", "partner_id").agg(F.sum(F.least("score", "theirs")).alias("lower"), F.count("*").alias("both"))
    )
    met = shared.groupBy("player_id").agg(F.count("*").alias("met"))
    # One row per keeper of a season, a few for each team, so one task can rank them.
    ranked = own.select(F.col("player_id").alias("partner_id"), F.row_number().over(Window.orderBy(F.desc("own"), "player_id")).alias("place"))
    strongest = (
        own.join(met, "player_id", "left")
        .select("player_id", F.explode(F.sequence(F.lit(1), (F.coalesce("met", F.lit(0)) + 2).cast("int"))).alias("place"))
        .join(ranked, "place").filter("player_id != partner_id")
        .select("player_id", "partner_id", F.lit(0).cast("decimal(20,6)").alias("lower"), F.lit(0).cast("long").alias("both"))
    )
    pairs = shared.unionByName(strongest).groupBy("player_id", "partner_id").agg(F.sum("lower").alias("lower"), F.sum("both").alias("both"))
    theirs = own.select(F.col("player_id").alias("partner_id"), F.col("own").alias("their_own"), F.col("days").alias("their_days"))
    best = (
        pairs.join(own, "player_id").join(theirs, "partner_id")
        .groupBy("player_id")
        .agg(F.max(F.struct(
            (F.col("own") + F.col("their_own") - F.col("lower")).alias("points"),
            (-F.col("partner_id")).alias("lowest"),
            (F.col("days") + F.col("their_days") - F.col("both")).alias("match_days"),
        )).alias("best"))
    )
    return own.join(best, "player_id", "left").select(
        "player_id",
        (-F.col("best.lowest")).alias("partner_id"),
        F.round("best.points", 2).cast("double").alias("pair_points"),
        F.col("best.match_days").alias("match_days"),
        F.round("own", 2).cast("double").alias("own_points"),
    )
