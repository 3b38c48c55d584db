"""Season reports, the auction sheet and snapshot histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchline.functions.columns import hundredths, round_mean_hundredths

STAT_COLUMNS = [
    "player_id", "appearances", "goals_scored", "assists", "goals_conceded", "penalties_scored",
    "penalties_missed", "yellow_cards", "red_cards", "converted_cards", "grade", "fanta_grade",
    "first_half_appearances", "first_half_fanta_grade", "second_half_appearances", "second_half_fanta_grade",
]

# The season's first half is match days 1-19, the second 20-38.
FIRST_HALF_LAST_DAY = 19


def _season_appearances(player_match: DataFrame, player_grade: DataFrame, match_days: DataFrame) -> DataFrame:
    """Appearances with their grade, fanta grade (grade + bonus) and day number."""
    return player_match.join(match_days, "match_day_id", "inner").join(
        player_grade, ["match_day_id", "player_id", "team_id"], "inner"
    ).withColumn("_g", hundredths(F.col("grade"))).withColumn(
        "_fg", hundredths(F.col("grade") + F.col("fanta_bonus_total"))
    )


def _stat_aggregates() -> list:
    first = F.col("number").between(1, FIRST_HALF_LAST_DAY)
    second = F.col("number").between(FIRST_HALF_LAST_DAY + 1, 38)
    return [
        F.count("*").alias("appearances"),
        *[F.sum(c).cast("long").alias(c) for c in
          ("goals_scored", "assists", "goals_conceded", "penalties_scored", "penalties_missed")],
        F.sum("yellow_card").cast("long").alias("yellow_cards"),
        F.sum("red_card").cast("long").alias("red_cards"),
        F.sum("_g").alias("_g"),
        F.sum("_fg").alias("_fg"),
        F.count(F.when(first, 1)).alias("_n1"),
        F.sum(F.when(first, F.col("_fg"))).alias("_fg1"),
        F.count(F.when(second, 1)).alias("_n2"),
        F.sum(F.when(second, F.col("_fg"))).alias("_fg2"),
    ]


def _stat_columns() -> list:
    return [
        "player_id", "appearances", "goals_scored", "assists", "goals_conceded", "penalties_scored",
        "penalties_missed", "yellow_cards", "red_cards",
        (F.col("red_cards") * 2 + F.col("yellow_cards")).alias("converted_cards"),
        round_mean_hundredths(F.col("_g"), F.col("appearances")).alias("grade"),
        round_mean_hundredths(F.col("_fg"), F.col("appearances")).alias("fanta_grade"),
        F.when(F.col("_n1") > 0, F.col("_n1")).alias("first_half_appearances"),
        round_mean_hundredths(F.col("_fg1"), F.col("_n1")).alias("first_half_fanta_grade"),
        F.when(F.col("_n2") > 0, F.col("_n2")).alias("second_half_appearances"),
        round_mean_hundredths(F.col("_fg2"), F.col("_n2")).alias("second_half_fanta_grade"),
    ]


def player_season_stats(
    player_match: DataFrame,
    player_grade: DataFrame,
    match_days: DataFrame,
    seasons: DataFrame,
    year: int = 2023,
    series: str = "FPI",
) -> DataFrame:
    """Per player, one season's appearances, sums, mean grades and half-season splits.

    The season and series filters sit on the small dimension and grade sides, so the scan
    of the grade fact prunes to one series and the day join keeps one season.
    """
    days = match_days.join(seasons.filter(F.col("year_start") == year).select("season_id"), "season_id", "left_semi")
    grade = player_grade.filter(F.col("data_source_id") == series).select("match_day_id", "player_id", "team_id", "grade")
    apps = _season_appearances(player_match, grade, days.select("match_day_id", "number"))
    return apps.groupBy("player_id").agg(*_stat_aggregates()).select(*_stat_columns())


def player_season_stats_all(
    player_match: DataFrame, player_grade: DataFrame, match_days: DataFrame
) -> DataFrame:
    """The season report for every season and grade series in one aggregation."""
    days = match_days.select("match_day_id", "number", "season_id")
    apps = _season_appearances(player_match, player_grade, days)
    agg = apps.groupBy("season_id", "data_source_id", "player_id").agg(*_stat_aggregates())
    return agg.select("season_id", "data_source_id", *_stat_columns())


def preferred_links(links: DataFrame) -> DataFrame:
    """One link per code_fm: newest season first, then the lowest code_fpi."""
    best = links.groupBy("code_fm").agg(
        F.max(F.struct(F.col("season_id"), (-F.col("code_fpi")).alias("_neg"))).alias("_b")
    )
    return best.select("code_fm", (-F.col("_b._neg")).alias("code_fpi"))


def auction_sheet(roster: DataFrame, links: DataFrame, stats: DataFrame) -> DataFrame:
    """Newest roster with each linked player's season statistics, sorted for an auction.

    ``roster`` is the valid roster at its newest load. Every roster row appears once;
    unlinked or statistic-less rows carry NULL statistics.
    """
    linked = roster.join(preferred_links(links), "code_fm", "left")
    with_stats = linked.join(stats, F.col("code_fpi") == F.col("player_id"), "left")
    return with_stats.orderBy("team_id", "role", F.desc("value")).select(
        "name", "role", "team_id", "value", *STAT_COLUMNS
    )


def player_form(player_match: DataFrame, player_grade: DataFrame, match_days: DataFrame, series: str = "FPI",
                window: int = 5) -> DataFrame:
    """Each appearance with the player's mean fanta grade over their last ``window`` appearances
    of that season (the current one included), rounded to 2 places as the season report is.

    The window is partitioned by (season, player), so a group never exceeds one player's
    season, whatever the volume.
    """
    grade = player_grade.filter(F.col("data_source_id") == series).select(
        "match_day_id", "player_id", "team_id", "grade")
    apps = _season_appearances(player_match, grade, match_days.select("match_day_id", "number", "season_id"))
    last = (Window.partitionBy("season_id", "player_id").orderBy("number", "match_day_id", "team_id")
            .rowsBetween(-(window - 1), Window.currentRow))
    return apps.select(
        "season_id", "player_id", "match_day_id", "number", "team_id",
        round_mean_hundredths(F.col("_fg"), F.lit(1)).alias("fanta_grade"),
        F.count("*").over(last).alias("form_appearances"),
        round_mean_hundredths(F.sum("_fg").over(last), F.count("*").over(last)).alias("form_fanta_grade"),
    )


def coach_tenures(matches: DataFrame, match_days: DataFrame) -> DataFrame:
    """Runs of consecutive matches in which one coach led a team, per season.

    ``matches`` are all staged matches, a coach that could not be resolved being null. Such a match
    ends a run, and runs of unknown coaches are left out.

    Each match gives one row per side; within a (season, team) the matches are numbered by
    day, and again within (season, team, coach): the difference of the two numbers is
    constant along an unbroken run (the gaps-and-islands pattern), so one grouping yields the
    runs. Windows are bounded by one team's season.
    """
    days = match_days.select("match_day_id", "season_id", "number")
    facts = matches.join(days, "match_day_id", "inner")

    def side(own: str):
        return F.struct(F.col(f"{own}_team_id").alias("team_id"), F.col(f"{own}_coach_id").alias("coach_id"))

    sides = facts.select("season_id", "number", "match_day_id", F.inline(F.array(side("home"), side("away"))))
    by_team = Window.partitionBy("season_id", "team_id").orderBy("number", "match_day_id")
    by_coach = Window.partitionBy("season_id", "team_id", "coach_id").orderBy("number", "match_day_id")
    runs = sides.withColumn("_run", F.row_number().over(by_team) - F.row_number().over(by_coach)).filter(
        F.col("coach_id").isNotNull())
    grouped = runs.groupBy("season_id", "team_id", "coach_id", "_run").agg(
        F.min(F.struct("number", "match_day_id")).alias("_first"),
        F.max(F.struct("number", "match_day_id")).alias("_last"),
        F.count("*").alias("matches"),
    )
    return grouped.select(
        "season_id", "team_id", "coach_id",
        F.col("_first.match_day_id").alias("first_match_day_id"),
        F.col("_last.match_day_id").alias("last_match_day_id"),
        "matches",
    )


def head_to_head(matches: DataFrame, match_days: DataFrame) -> DataFrame:
    """Per season and pair of teams (team_a before team_b), their completed matches against each
    other: played, wins of each, draws and goals of each. One aggregation keyed by the pair."""
    days = match_days.select("match_day_id", "season_id")
    played = matches.filter(F.col("status") == "completed").join(days, "match_day_id", "inner")
    home_first = F.col("home_team_id") < F.col("away_team_id")
    pairs = played.select(
        "season_id",
        F.when(home_first, F.col("home_team_id")).otherwise(F.col("away_team_id")).alias("team_a"),
        F.when(home_first, F.col("away_team_id")).otherwise(F.col("home_team_id")).alias("team_b"),
        F.when(home_first, F.col("home_goals")).otherwise(F.col("away_goals")).alias("_a"),
        F.when(home_first, F.col("away_goals")).otherwise(F.col("home_goals")).alias("_b"),
    )
    return pairs.groupBy("season_id", "team_a", "team_b").agg(
        F.count("*").alias("played"),
        F.count_if(F.col("_a") > F.col("_b")).alias("team_a_wins"),
        F.count_if(F.col("_a") < F.col("_b")).alias("team_b_wins"),
        F.count_if(F.col("_a") == F.col("_b")).alias("draws"),
        F.sum("_a").cast("long").alias("team_a_goals"),
        F.sum("_b").cast("long").alias("team_b_goals"),
    )


def value_for_money(player_match: DataFrame, player_grade: DataFrame, match_days: DataFrame,
                    snapshots: DataFrame, series: str = "FPI") -> DataFrame:
    """Per player and season: fanta points (sum of grade + bonus) against the player's current
    price in the season's newest price snapshot listing them, as points per credit.

    Points are summed as whole hundredths and the ratio rounded half away from zero with
    integer arithmetic (prices are whole), so the result does not depend on float rounding.
    """
    grade = player_grade.filter(F.col("data_source_id") == series).select(
        "match_day_id", "player_id", "team_id", "grade")
    apps = _season_appearances(player_match, grade, match_days.select("match_day_id", "number", "season_id"))
    points = apps.groupBy("season_id", "player_id").agg(
        F.count("*").alias("appearances"), F.sum("_fg").alias("_points"))
    price = snapshots.groupBy("season_id", F.col("code_fpi").alias("player_id")).agg(
        F.max(F.struct("load_ts", "price_current")).alias("_p"))
    joined = points.join(price, ["season_id", "player_id"], "inner")
    whole_price = F.col("_p.price_current").cast("long")
    return joined.select(
        "season_id", "player_id", "appearances",
        round_mean_hundredths(F.col("_points"), F.lit(1)).alias("fanta_points"),
        F.col("_p.price_current").alias("price"),
        round_mean_hundredths(F.col("_points"), whole_price).alias("points_per_credit"),
    )


# Formations an eleven may take: defenders, midfielders and attackers behind one goalkeeper.
FORMATIONS = [(3, 4, 3), (3, 5, 2), (4, 3, 3), (4, 4, 2), (4, 5, 1), (5, 3, 2), (5, 4, 1)]

# Sub-groups a (day, role) group is split into before its top five is taken.
TOP_K_SALT = 32


def best_eleven(player_match: DataFrame, player_grade: DataFrame, roles: DataFrame, series: str = "FPI") -> DataFrame:
    """Per match day, the eleven with the highest total fanta grade in a valid formation.

    The best five of each (day, role) are found in two steps: first within ``TOP_K_SALT``
    sub-groups keyed by a hash of the player, then among the at most 160 survivors, so a day
    holding a large share of the appearances is still spread over many tasks. Each day's
    candidates give cumulative sums per role; every formation is scored from them in one
    row, the best one (ties: the first in ``FORMATIONS`` order) picks the players.
    ``roles`` gives each appearance's role (match_day_id, player_id, team_id, role).
    """
    grade = player_grade.filter(F.col("data_source_id") == series).select(
        "match_day_id", "player_id", "team_id", "grade")
    keys = ["match_day_id", "player_id", "team_id"]
    apps = player_match.join(grade, keys, "inner").join(roles.select(*keys, "role"), keys, "inner").select(
        "match_day_id", "player_id", "team_id", "role",
        hundredths(F.col("grade") + F.col("fanta_bonus_total")).alias("_fg"))
    order = [F.desc("_fg"), "player_id", "team_id"]
    salted = apps.withColumn("_salt", F.pmod(F.xxhash64("player_id", "team_id"), F.lit(TOP_K_SALT)))
    first = salted.withColumn(
        "_r", F.row_number().over(Window.partitionBy("match_day_id", "role", "_salt").orderBy(*order)))
    top = first.filter(F.col("_r") <= 5).withColumn(
        "rank", F.row_number().over(Window.partitionBy("match_day_id", "role").orderBy(*order)))
    top = top.filter(F.col("rank") <= 5).drop("_salt", "_r")
    cum = top.withColumn("_cum", F.sum("_fg").over(
        Window.partitionBy("match_day_id", "role").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)))

    def at(role: str, k: int):
        return F.max(F.when((F.col("role") == role) & (F.col("rank") == k), F.col("_cum")))

    sums = cum.groupBy("match_day_id").agg(
        at("G", 1).alias("g1"),
        *[at(r, k).alias(f"{r.lower()}{k}") for r, ks in (("D", (3, 4, 5)), ("M", (3, 4, 5)), ("A", (1, 2, 3)))
          for k in ks])
    options = F.array(*[
        F.struct((F.col("g1") + F.col(f"d{d}") + F.col(f"m{m}") + F.col(f"a{a}")).alias("total"),
                 F.lit(-i).alias("_pref"), F.lit(f"{d}-{m}-{a}").alias("formation"),
                 F.lit(d).alias("d"), F.lit(m).alias("m"), F.lit(a).alias("a"))
        for i, (d, m, a) in enumerate(FORMATIONS)])
    chosen = sums.select(
        "match_day_id",
        F.array_max(F.filter(options, lambda o: o["total"].isNotNull())).alias("_best"),
    ).filter(F.col("_best").isNotNull())
    picked = cum.join(chosen, "match_day_id", "inner").filter(
        F.col("rank") <= F.when(F.col("role") == "G", 1).when(F.col("role") == "D", F.col("_best.d"))
        .when(F.col("role") == "M", F.col("_best.m")).when(F.col("role") == "A", F.col("_best.a")))
    return picked.select(
        "match_day_id", F.col("_best.formation").alias("formation"),
        round_mean_hundredths(F.col("_best.total"), F.lit(1)).alias("total_fanta_grade"),
        "role", F.col("rank").cast("int").alias("rank"), "player_id", "team_id",
        round_mean_hundredths(F.col("_fg"), F.lit(1)).alias("fanta_grade"),
    )


def grade_agreement(player_grade: DataFrame, match_days: DataFrame) -> DataFrame:
    """Per season and player, how far the three grade series disagree on the same appearances:
    the mean absolute difference of each pair of series, from exact hundredths.

    The grade fact is pivoted back to one row per appearance by a grouped aggregation (three
    rows per key, combined map-side) and then aggregated per player and season.
    """
    keys = ["match_day_id", "player_id", "team_id"]
    wide = player_grade.groupBy(*keys).agg(*[
        F.max(F.when(F.col("data_source_id") == s, hundredths(F.col("grade")))).alias(s)
        for s in ("FPI", "ITA", "ST")])
    apps = wide.join(match_days.select("match_day_id", "season_id"), "match_day_id", "inner").filter(
        F.col("FPI").isNotNull() & F.col("ITA").isNotNull() & F.col("ST").isNotNull())
    n = F.count("*")
    return apps.groupBy("season_id", "player_id").agg(
        n.alias("appearances"),
        round_mean_hundredths(F.sum(F.abs(F.col("FPI") - F.col("ITA"))), n).alias("fpi_ita_gap"),
        round_mean_hundredths(F.sum(F.abs(F.col("FPI") - F.col("ST"))), n).alias("fpi_st_gap"),
        round_mean_hundredths(F.sum(F.abs(F.col("ITA") - F.col("ST"))), n).alias("ita_st_gap"),
    )


def home_away_split(matches: DataFrame, match_days: DataFrame) -> DataFrame:
    """Per season, team and venue (home or away): the record over the completed staged matches."""
    days = match_days.select("match_day_id", "season_id")
    played = matches.filter(F.col("status") == "completed").join(days, "match_day_id", "inner")

    def side(own: str, other: str):
        return F.struct(F.lit(own).alias("venue"), F.col(f"{own}_team_id").alias("team_id"),
                        F.col(f"{own}_goals").alias("goals_for"), F.col(f"{other}_goals").alias("goals_against"))

    sides = played.select("season_id", F.inline(F.array(side("home", "away"), side("away", "home"))))
    won = F.col("goals_for") > F.col("goals_against")
    drawn = F.col("goals_for") == F.col("goals_against")
    return sides.groupBy("season_id", "team_id", "venue").agg(
        F.count("*").alias("played"),
        F.count_if(won).alias("won"),
        F.count_if(drawn).alias("drawn"),
        F.count_if(F.col("goals_for") < F.col("goals_against")).alias("lost"),
        F.sum("goals_for").cast("long").alias("goals_for"),
        F.sum("goals_against").cast("long").alias("goals_against"),
        (F.count_if(won) * 3 + F.count_if(drawn)).alias("points"),
    )


def keeper_clean_sheets(appearances: DataFrame, match_days: DataFrame) -> DataFrame:
    """Per season and goalkeeper: appearances, clean sheets and goals conceded (also per
    appearance, rounded half away from zero on exact hundredths)."""
    keepers = appearances.filter(F.col("role") == "G").join(
        match_days.select("match_day_id", "season_id"), "match_day_id", "inner")
    n = F.count("*")
    conceded = F.sum("goals_conceded").cast("long")
    return keepers.groupBy("season_id", "player_id").agg(
        n.alias("appearances"),
        F.count_if(F.col("goals_conceded") == 0).alias("clean_sheets"),
        conceded.alias("goals_conceded"),
        round_mean_hundredths(conceded * 100, n).alias("conceded_per_appearance"),
    )


def league_table(matches: DataFrame, match_days: DataFrame) -> DataFrame:
    """Standings per season from the completed staged matches: 3 points a win, 1 a draw.

    Each match gives one row per side (an ``inline`` of two structs, no second scan); teams
    are then aggregated per season, and ranked inside their season by points, goal
    difference, goals scored and team id (a window over one season's teams).
    """
    days = match_days.select("match_day_id", "season_id")
    played = matches.filter(F.col("status") == "completed").join(days, "match_day_id", "inner")

    def side(own: str, other: str):
        return F.struct(
            F.col(f"{own}_team_id").alias("team_id"),
            F.col(f"{own}_goals").alias("goals_for"),
            F.col(f"{other}_goals").alias("goals_against"),
        )

    sides = played.select("season_id", F.inline(F.array(side("home", "away"), side("away", "home"))))
    won = F.col("goals_for") > F.col("goals_against")
    drawn = F.col("goals_for") == F.col("goals_against")
    table = sides.groupBy("season_id", "team_id").agg(
        F.count("*").alias("played"),
        F.count_if(won).alias("won"),
        F.count_if(drawn).alias("drawn"),
        F.count_if(F.col("goals_for") < F.col("goals_against")).alias("lost"),
        F.sum("goals_for").cast("long").alias("goals_for"),
        F.sum("goals_against").cast("long").alias("goals_against"),
    )
    table = table.withColumn("goal_difference", F.col("goals_for") - F.col("goals_against")).withColumn(
        "points", F.col("won") * 3 + F.col("drawn"))
    order = Window.partitionBy("season_id").orderBy(
        F.desc("points"), F.desc("goal_difference"), F.desc("goals_for"), "team_id")
    return table.select(
        "season_id", F.row_number().over(order).cast("int").alias("rank"), "team_id", "played", "won", "drawn",
        "lost", "goals_for", "goals_against", "goal_difference", "points",
    )


def team_moves(listings: DataFrame) -> DataFrame:
    """Players who left a team for another between two consecutive price lists of a season.

    A list may name a player under two teams by mistake. Only a team that is gone from the newer
    list and one that was not on the older one make a move (the first of each by id).
    The window is one player's lists of one season, a handful of rows whatever the volume.
    """
    lists = listings.groupBy("season_id", "code_fpi", "load_ts").agg(
        F.max("name").alias("name"), F.collect_set("team_id").alias("teams"))
    by_player = Window.partitionBy("season_id", "code_fpi").orderBy("load_ts")
    ordered = lists.withColumns({"before": F.lag("teams").over(by_player), "last_seen_before": F.lag("load_ts").over(by_player)})
    return ordered.select(
        "season_id", "code_fpi", "name",
        F.array_min(F.array_except("before", "teams")).alias("from_team_id"),
        F.array_min(F.array_except("teams", "before")).alias("to_team_id"),
        "last_seen_before", F.col("load_ts").alias("first_seen_after"),
    ).filter("from_team_id IS NOT NULL AND to_team_id IS NOT NULL")


def price_history(snapshots: DataFrame) -> DataFrame:
    """How each player's current price moved across the kept snapshots of a season."""
    grouped = snapshots.groupBy("season_id", "code_fpi").agg(
        F.count_distinct("load_ts").alias("snapshots"),
        F.min(F.struct("load_ts", "price_current")).alias("_first"),
        F.max(F.struct("load_ts", "price_current")).alias("_last"),
        F.min("price_current").alias("min_price"),
        F.max("price_current").alias("max_price"),
    )
    return grouped.select(
        "season_id", "code_fpi", "snapshots",
        F.col("_first.price_current").alias("first_price"),
        F.col("_last.price_current").alias("last_price"),
        (F.col("_last.price_current") - F.col("_first.price_current")).alias("change"),
        "min_price", "max_price",
        F.col("_first.load_ts").alias("first_seen"),
        F.col("_last.load_ts").alias("last_seen"),
    )


def roster_changes(rosters: DataFrame, season: DataFrame) -> DataFrame:
    """Players who joined or left between the two newest roster loads of the season."""
    of_season = rosters.join(F.broadcast(season), "season_id", "left_semi")
    loads = of_season.select("load_ts").distinct()
    newest = loads.agg(F.max("load_ts").alias("_l1"))
    second = loads.join(F.broadcast(newest), F.col("load_ts") < F.col("_l1")).agg(F.max("load_ts").alias("_l2"))
    bounds = newest.crossJoin(second).filter(F.col("_l2").isNotNull())
    tagged = of_season.join(F.broadcast(bounds), (F.col("load_ts") == F.col("_l1")) | (F.col("load_ts") == F.col("_l2")))
    tagged = tagged.withColumn("_at_l1", F.col("load_ts") == F.col("_l1"))
    per_code = tagged.groupBy("code_fm").agg(
        F.max(F.when(F.col("_at_l1"), 1).otherwise(0)).alias("_in1"),
        F.max(F.when(~F.col("_at_l1"), 1).otherwise(0)).alias("_in2"),
        F.max(F.struct("load_ts", "name", "team_id", "value")).alias("_r"),
    )
    changed = per_code.filter(F.col("_in1") != F.col("_in2"))
    return changed.select(
        "code_fm",
        F.when(F.col("_in1") == 1, "joined").otherwise("left").alias("change"),
        F.col("_r.name").alias("name"), F.col("_r.team_id").alias("team_id"), F.col("_r.value").alias("value"),
    )


def forecast_grades(player_match: DataFrame, player_grade: DataFrame, match_days: DataFrame, seasons: DataFrame,
                    year: int, series: str, weight: float = 5.0) -> DataFrame:
    """Forecast the fanta grade of every appearance of a season from earlier match days alone.

    The forecast is the mean of the player's own earlier appearances, drawn towards the mean of all players as if
    ``weight`` further appearances had had it. Appearances before which nobody played are left out.
    """
    days = match_days.join(seasons.select("season_id", "year_start"), "season_id").filter(F.col("year_start") <= year)
    played = (
        player_match.select("match_day_id", "player_id", "team_id", "fanta_bonus_total")
        .join(player_grade.filter(F.col("data_source_id") == series), ["match_day_id", "player_id", "team_id"])
        .join(days.select("match_day_id", "year_start", (F.col("year_start") * 100 + F.col("number")).alias("day")), "match_day_id")
        .withColumn("actual", F.col("grade") + F.col("fanta_bonus_total"))
    )
    # One row per match day, so this window stays small however many players there are.
    earlier = Window.orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    usual = played.groupBy("day").agg(F.sum("actual").alias("total"), F.count("actual").alias("n")).select(
        "day", (F.sum("total").over(earlier) / F.sum("n").over(earlier)).alias("usual")).filter("usual is not null")
    own = Window.partitionBy("player_id").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    total, count = F.coalesce(F.sum("actual").over(own), F.lit(0.0)), F.count("actual").over(own)
    return (
        played.select("*", total.alias("own_total"), count.alias("own_count"))
        .filter(F.col("year_start") == year)
        .join(usual, "day")
        .select("match_day_id", "player_id", "team_id",
                ((F.col("own_total") + weight * F.col("usual")) / (F.col("own_count") + weight)).alias("forecast"), "actual")
    )
