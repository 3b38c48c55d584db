"""Validation rules, rule reports and key audits.

Each rule is a named Column that is true when a row breaks it. A NULL outcome passes, as a
SQL ``CHECK`` does, so nullable columns are only tested when they hold a value; the ``missing``
rule covers required columns. Rule names are kept in ascending order so a row's ``reasons``
array is sorted without an extra sort.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.functions.columns import MATCH_DAY_ID_PATTERN, ROLES, STATUSES


@dataclass(frozen=True)
class Rule:
    name: str
    broken: Column


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def _any_null(columns: list[str]) -> Column:
    return _any([F.col(c).isNull() for c in columns])


MATCH_NULLABLE = ("home_coach_name", "away_coach_name", "duration_minutes")
MATCH_GOALS = ("home_goals", "home_penalty_goals", "away_goals", "away_penalty_goals")
TIME_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def match_rules(columns: list[str]) -> list[Rule]:
    """Rules of the staged match table."""
    required = [c for c in columns if c not in MATCH_NULLABLE]
    rules = [
        Rule("day_id_format", ~F.col("match_day_id").rlike(MATCH_DAY_ID_PATTERN)),
        Rule("duration_range", ~F.col("duration_minutes").between(0, 120)),
        Rule("goals_negative", _any([F.col(c) < 0 for c in MATCH_GOALS])),
        Rule("missing", _any_null(required)),
        Rule("status_unknown", ~F.col("status").isin(STATUSES)),
        Rule("team_id_format", (F.length("home_team_id") != 3) | (F.length("away_team_id") != 3)),
        Rule("time_format", ~F.col("time").rlike(TIME_PATTERN)),
        Rule("time_zone", F.col("time_zone") != "UTC+2"),
    ]
    return sorted(rules, key=lambda r: r.name)


GRADE_COLUMNS = ("fantacalcio_punto_it_grade", "italia_grade", "statistical_grade")
FANTA_COLUMNS = ("fantacalcio_punto_it_fanta_grade", "italia_fanta_grade", "statistical_fanta_grade")
COUNTERS = (
    "goals_scored", "goals_conceded", "own_goals", "penalties_scored",
    "penalties_missed", "penalties_saved", "assists",
)
FLAGS = ("yellow_card", "red_card", "subbed_in", "subbed_out")


def grade_rules(columns: list[str]) -> list[Rule]:
    """Rules of the staged per-player grade table."""
    required = [c for c in columns if c != "code_fpi"]
    rules = [
        Rule("code_missing", F.col("code_fpi").isNull()),
        Rule("counter_negative", _any([F.col(c) < 0 for c in COUNTERS])),
        Rule("day_id_format", ~F.col("match_day_id").rlike(MATCH_DAY_ID_PATTERN)),
        Rule("flag_value", _any([~F.col(c).isin(0, 1) for c in FLAGS])),
        Rule("grade_range", _any([~F.col(c).between(0, 10) for c in GRADE_COLUMNS])),
        Rule("missing", _any_null(required)),
        Rule("role_unknown", ~F.col("role").isin(ROLES)),
    ]
    return sorted(rules, key=lambda r: r.name)


def calendar_rules() -> list[Rule]:
    """Rules of the staged match-day table."""
    return [
        Rule("number_range", ~F.col("number").between(1, 38)),
        Rule("status_unknown", ~F.col("status").isin(STATUSES)),
        Rule("year_range", ~F.col("season_year_start").between(1980, 2050)),
    ]


def price_rules() -> list[Rule]:
    """Rules of the price snapshots: known role, prices whole and not negative."""
    return [
        Rule("price_current", (F.col("price_current") < 0) | (F.col("price_current") != F.floor("price_current"))),
        Rule("price_initial", F.col("price_initial") < 0),
        Rule("role_unknown", ~F.col("role").isin(ROLES)),
    ]


def roster_rules(require_team: bool = True, require_role: bool = True) -> list[Rule]:
    """Rules of the second provider's roster snapshots."""
    rules = [Rule("value_range", ~(F.col("value") > 0))]
    if require_role:
        rules.append(Rule("role_unknown", ~F.col("role").isin(ROLES)))
    if require_team:
        rules.append(Rule("team_missing", F.col("team_id").isNull()))
    return sorted(rules, key=lambda r: r.name)


def reasons(rules: list[Rule]) -> Column:
    """Names of the broken rules, ascending; empty when the row is valid."""
    return F.array_compact(F.array(*[F.when(r.broken, F.lit(r.name)) for r in rules]))


def passes(rules: list[Rule]) -> Column:
    """True when no rule is broken (a NULL outcome passes)."""
    return ~F.coalesce(_any([r.broken for r in rules]), F.lit(False))


def keep_valid(df: DataFrame, rules: list[Rule]) -> DataFrame:
    return df.filter(_all_pass(rules))


def _all_pass(rules: list[Rule]) -> Column:
    return reduce(lambda a, b: a & b, [~F.coalesce(r.broken, F.lit(False)) for r in rules])


def with_reasons(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``reasons`` (array of broken rule names) and ``valid``."""
    return df.withColumn("reasons", reasons(rules)).withColumn("valid", F.size("reasons") == 0)


def validate_rows(match_rows: DataFrame) -> DataFrame:
    """Each match row with the rules it breaks."""
    checked = with_reasons(match_rows, match_rules(match_rows.columns))
    return checked.select("ingest_seq", "row_pos", "valid", "reasons")


def split_valid(df: DataFrame, rules: list[Rule]) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with their reasons)."""
    checked = with_reasons(df, rules)
    valid = checked.filter("valid").drop("reasons", "valid")
    quarantined = checked.filter(~F.col("valid")).drop("valid")
    return valid, quarantined


def rejection_summary(grade_rows: DataFrame) -> DataFrame:
    """Rows of the grade table breaking each rule; rules nobody breaks are left out.

    One scan with one global partial aggregation: each task counts locally and only one
    small row per task is shuffled.
    """
    rules = grade_rules(grade_rows.columns)
    counts = grade_rows.agg(*[F.count_if(F.coalesce(r.broken, F.lit(False))).alias(r.name) for r in rules])
    long = counts.unpivot([], [r.name for r in rules], "rule", "rows")
    return long.filter(F.col("rows") > 0).select("rule", F.col("rows").cast("long"))


def save_rejected_batch(match_rows: DataFrame) -> DataFrame:
    """Every row of every match batch that holds an invalid row, with its reasons as text."""
    checked = with_reasons(match_rows, match_rules(match_rows.columns))
    bad_batches = checked.filter(~F.col("valid")).select("ingest_seq").distinct()
    rejected = checked.join(bad_batches, "ingest_seq", "left_semi")
    return rejected.select(
        "ingest_seq", "row_pos", "match_day_id", "home_team_id", "match_code_serie_a_api",
        F.array_join("reasons", ";").alias("reasons"),
    )


def audit_keys(match_rows: DataFrame, grade_rows: DataFrame, staged_day_ids: DataFrame) -> DataFrame:
    """Duplicate batch keys and orphan references, reported without dropping anything.

    ``staged_day_ids`` holds the ``match_day_id`` of every calendar day.
    """
    dup = (
        match_rows.groupBy("match_day_id", "home_team_id", "ingest_seq").count()
        .filter(F.col("count") > 1)
        .select(
            F.lit("duplicate_match_key").alias("check_name"),
            F.concat_ws("|", "match_day_id", "home_team_id", F.col("ingest_seq").cast("string")).alias("key_text"),
            F.col("count").alias("rows"),
        )
    )
    orphan_days = (
        grade_rows.groupBy("match_day_id").count()
        .join(staged_day_ids, "match_day_id", "left_anti")
        .select(F.lit("orphan_grade_day").alias("check_name"), F.col("match_day_id").alias("key_text"),
                F.col("count").alias("rows"))
    )
    home_ids = match_rows.select(F.col("home_team_id").alias("away_team_id")).distinct()
    orphan_teams = (
        match_rows.groupBy("away_team_id").count()
        .join(home_ids, "away_team_id", "left_anti")
        .select(F.lit("orphan_away_team").alias("check_name"), F.col("away_team_id").alias("key_text"),
                F.col("count").alias("rows"))
    )
    return dup.unionByName(orphan_days).unionByName(orphan_teams)


def changed_keys(valid_match_rows: DataFrame) -> DataFrame:
    """Matches loaded in more than one batch and whether the score moved from first to last load."""
    order = [F.col("ingest_seq"), F.col("row_pos")]
    payload = [F.col("home_goals"), F.col("away_goals"), F.col("status")]
    grouped = valid_match_rows.groupBy("match_day_id", "home_team_id").agg(
        F.count_distinct("ingest_seq").alias("loads"),
        F.min("ingest_seq").alias("first_seq"),
        F.max("ingest_seq").alias("last_seq"),
        F.min(F.struct(*order, *payload)).alias("_first"),
        F.max(F.struct(*order, *payload)).alias("_last"),
    )
    return grouped.filter(F.col("loads") >= 2).select(
        "match_day_id", "home_team_id", "loads", "first_seq", "last_seq",
        (~F.col("_first.home_goals").eqNullSafe(F.col("_last.home_goals"))
         | ~F.col("_first.away_goals").eqNullSafe(F.col("_last.away_goals"))).alias("score_changed"),
        F.col("_last.status").alias("final_status"),
    )


def keep_until_bad_page(pages: DataFrame) -> DataFrame:
    """Per (ingest_seq, feed), keep pages before the first invalid one (pages ordered by page_id).

    ``pages`` holds page_id, ingest_seq, feed and a boolean ``invalid``. The first invalid
    page of each group is found with a grouped ``min`` (map-side combined), then joined back.
    """
    first_bad = (
        pages.filter("invalid").groupBy("ingest_seq", "feed").agg(F.min("page_id").alias("_first_bad"))
    )
    return (
        pages.join(first_bad, ["ingest_seq", "feed"], "left")
        .withColumn("kept", F.col("_first_bad").isNull() | (F.col("page_id") < F.col("_first_bad")))
        .select("page_id", "ingest_seq", "feed", "invalid", "kept")
    )


__all__ = [
    "Rule", "match_rules", "grade_rules", "calendar_rules", "price_rules", "roster_rules",
    "reasons", "passes", "keep_valid", "with_reasons", "validate_rows", "split_valid",
    "rejection_summary", "save_rejected_batch", "audit_keys", "changed_keys", "keep_until_bad_page",
]
