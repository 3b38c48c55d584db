"""Staged tables: validated extractor batches merged by key, last load wins.

Each ``staged_*`` function turns a table of extracted records (every batch ever loaded,
tagged with ``ingest_seq`` and ``row_pos``) into the staged table the warehouse reads:
invalid rows are left out and each key keeps its latest row. ``load_match_batches`` is the
form used when batches arrive on top of a stored table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.operators.quality import (
    calendar_rules,
    grade_rules,
    keep_valid,
    match_rules,
    price_rules,
    roster_rules,
    split_valid,
)
from pitchline.operators.upsert import last_wins, upsert

ORDER = ("ingest_seq", "row_pos")

DAY_KEY = ("season_year_start", "number")
MATCH_KEY = ("match_day_id", "home_team_id")
GRADE_KEY = ("match_day_id", "team_name", "code_fpi")
PRICE_KEY = ("load_ts", "code_fpi")
ROSTER_KEY = ("load_ts", "code_fm")

DAY_COLUMNS = ["season_code_serie_a_api", "season_year_start", "code_serie_a_api", "number", "status"]

# Columns of the staged match table, in the stored order (key first).
MATCH_COLUMNS = [
    "match_day_id", "home_team_id", "match_code_serie_a_api", "home_team_name", "home_goals",
    "home_penalty_goals", "home_schema", "home_coach_code_serie_a_api", "home_coach_name",
    "home_coach_surname", "away_team_id", "away_team_name", "away_goals", "away_penalty_goals",
    "away_schema", "away_coach_code_serie_a_api", "away_coach_name", "away_coach_surname", "status",
    "date", "time", "time_zone", "duration_minutes",
]

# Columns of an extracted match batch, in the declared order.
MATCH_BATCH_COLUMNS = [
    "ingest_seq", "row_pos", "match_day_id", "match_code_serie_a_api", "home_team_id", "home_team_name",
    "home_goals", "home_penalty_goals", "home_schema", "home_coach_code_serie_a_api", "home_coach_name",
    "home_coach_surname", "away_team_id", "away_team_name", "away_goals", "away_penalty_goals",
    "away_schema", "away_coach_code_serie_a_api", "away_coach_name", "away_coach_surname", "status",
    "date", "time", "time_zone", "duration_minutes",
]

GRADE_COLUMNS = [
    "match_day_id", "team_name", "code_fpi", "name", "role",
    "fantacalcio_punto_it_grade", "fantacalcio_punto_it_fanta_grade", "italia_grade",
    "italia_fanta_grade", "statistical_grade", "statistical_fanta_grade",
    "goals_scored", "goals_conceded", "own_goals", "penalties_scored", "penalties_missed",
    "penalties_saved", "assists", "yellow_card", "red_card", "subbed_in", "subbed_out", "ingest_seq",
]

PRICE_COLUMNS = ["load_ts", "season_id", "team_id", "name", "code_fpi", "role", "price_initial", "price_current"]
ROSTER_COLUMNS = ["load_ts", "season_id", "team_id", "code_fm", "name", "role", "value"]


class BatchColumnsError(ValueError):
    """A batch's column names or order differ from the table's declared ones."""


def staged_days(calendar_rows: DataFrame) -> DataFrame:
    """Valid calendar rows, one per (season_year_start, number), last load wins."""
    valid = keep_valid(calendar_rows, calendar_rules())
    merged = last_wins(valid.select(*ORDER, *DAY_COLUMNS), DAY_KEY, ORDER)
    return merged.select(*DAY_COLUMNS)


def staged_matches(match_rows: DataFrame) -> DataFrame:
    """Valid match rows, one per (match_day_id, home_team_id), last load wins."""
    valid = keep_valid(match_rows, match_rules(match_rows.columns))
    merged = last_wins(valid.select(*ORDER, *[c for c in MATCH_COLUMNS]), MATCH_KEY, ORDER)
    return merged.select(*MATCH_COLUMNS)


def valid_grade_rows(grade_rows: DataFrame) -> DataFrame:
    """Grade rows that break no rule, in the staged column order plus ``row_pos``."""
    return keep_valid(grade_rows, grade_rules(grade_rows.columns)).select(*GRADE_COLUMNS, "row_pos")


def staged_grades(grade_rows: DataFrame) -> DataFrame:
    """Valid grade rows, one per (match_day_id, team_name, code_fpi), last load wins.

    The winner supplies every column; ``ingest_seq`` records which load it came from.
    """
    merged = last_wins(valid_grade_rows(grade_rows), GRADE_KEY, ORDER)
    return merged.select(*GRADE_COLUMNS)


def price_snapshots(price_rows: DataFrame) -> DataFrame:
    """Every valid price-list load, one row per (load_ts, code_fpi).

    Snapshots never replace each other. A code listed twice in one snapshot keeps the row
    with the greatest team_id, then name, then price_current.
    """
    valid = keep_valid(price_rows, price_rules()).select(*PRICE_COLUMNS)
    return last_wins(valid, PRICE_KEY, ("team_id", "name", "price_current"))


def roster_snapshots(roster_rows: DataFrame, require_team: bool = True, require_role: bool = True) -> DataFrame:
    """Valid roster rows of the second provider (value above 0; team and role as asked),
    one row per (load_ts, code_fm)."""
    valid = keep_valid(roster_rows, roster_rules(require_team, require_role)).select(*ROSTER_COLUMNS)
    return last_wins(valid, ROSTER_KEY, ())


def check_batch_columns(batch: DataFrame, declared: Sequence[str]) -> None:
    """Refuse a batch whose ordered column names differ from the declared ones."""
    if list(batch.columns) != list(declared):
        raise BatchColumnsError(f"batch columns {batch.columns} differ from declared {list(declared)}")


def load_match_batches(
    match_rows: DataFrame, stored: DataFrame | None = None, reset_on_drift: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Apply all match batches to the stored table: check columns, quarantine bad rows, merge the rest.

    The stored table keeps the (ingest_seq, row_pos) of each row, so a load never overwrites a newer one, whatever
    the order of the runs, and one merge equals applying the batches one by one. Batches or a stored table with other columns than declared are
    an error unless ``reset_on_drift`` starts the table empty. Returns (new stored table, quarantined rows with reasons).
    """
    columns = [*ORDER, *MATCH_COLUMNS]
    for found, declared in ((match_rows, MATCH_BATCH_COLUMNS), (stored, columns)):
        if found is not None and list(found.columns) != declared:
            if not reset_on_drift:
                raise BatchColumnsError(f"columns {found.columns} differ from declared {declared}")
            stored = None
    valid, quarantined = split_valid(match_rows, match_rules(match_rows.columns))
    rows = valid.select(*columns)
    return last_wins(rows if stored is None else stored.unionByName(rows), MATCH_KEY, ORDER), quarantined


def latest_rows(df: DataFrame, ts: str = "load_ts") -> DataFrame:
    """Rows at the table-wide newest ``ts``; a one-row broadcast join, no sort."""
    newest = df.agg(F.max(ts).alias("_newest"))
    return df.join(F.broadcast(newest), F.col(ts) == F.col("_newest"), "left_semi")
