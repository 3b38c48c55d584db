"""One job per question a data team asks of the warehouse, each a function of (spark, tables_dir).

``tables_dir`` is a folder holding the landed pages and the extracted record tables as
``<name>.parquet``. Jobs whose work includes writing (staged tables, snapshots, reports, the
refresh log) write into a :class:`~pitchline.sources.store.Store` (by default a new run folder
in the session's shared checkpoint folder) and return what they wrote, read back.

Parameters default to the values the warehouse has always used (season 2023, grade series FPI,
seasons from 2015, 20 teams and 240 players per complete day, and so on).
"""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.operators import (
    drift, gaps, history, keepers, linkage, listings, match_goals, quality, ratings, reports, squad, staging, strength, warehouse,
)
from pitchline.operators import price_levels as levels
from pitchline.operators.refresh_log import log_refresh as append_log_rows
from pitchline.operators.refresh_log import ntz_literal, refresh_rows
from pitchline.operators.refresh_log import table_freshness as freshness_of
from pitchline.plans.warehouse import Warehouse, with_sources
from pitchline.sources import extract
from pitchline.sources.store import Store
from pitchline.sources.tables import Tables

# The run time the refresh log records when none is given.
DEFAULT_RUN_TIME = dt.datetime(2025, 1, 1, 12, 0, 0)

# When the earlier scheduled loads of a warehouse ended.
DEFAULT_RUN_ENDS = (dt.datetime(2024, 6, 30), dt.datetime(2024, 10, 15), dt.datetime(2024, 12, 20))


def _store(spark: SparkSession, store: Store | None) -> Store:
    return store if store is not None else Store(spark)


# --------------------------------------------------------------------------- extraction

def _reporting(store: Store, job: str) -> extract.Keep:
    """Stores a job's parsed pages, so that they are parsed once, and its invalid pages with the reason (``<job>_invalid``)."""

    def keep(pages: DataFrame) -> DataFrame:
        pages = store.write(pages, f"{job}_pages")
        store.write(extract.page_errors(pages).filter("invalid").drop("invalid"), f"{job}_invalid")
        return pages

    return keep


def extract_seasons(spark: SparkSession, tables_dir: str, store: Store | None = None) -> DataFrame:
    """Season options (year, code) of every landed home page."""
    return extract.extract_seasons(Tables(spark, tables_dir).landed_pages, _reporting(_store(spark, store), "seasons"))


def extract_match_days(spark: SparkSession, tables_dir: str, store: Store | None = None) -> DataFrame:
    """Match days of every landed season page, status mapped, season year from the newest home page."""
    return extract.extract_match_days(Tables(spark, tables_dir).landed_pages, _reporting(_store(spark, store), "match_days"))


def extract_matches(spark: SparkSession, tables_dir: str, store: Store | None = None) -> DataFrame:
    """Cleaned match records of every valid landed match-day page, after manual fixes."""
    t = Tables(spark, tables_dir)
    s = _store(spark, store)
    return extract.extract_matches(t.landed_pages, t.match_fixes, _reporting(s, "matches"), s.write)


def extract_player_prices(spark: SparkSession, tables_dir: str, store: Store | None = None) -> DataFrame:
    """One record per player row of every valid landed price-list page."""
    return extract.extract_player_prices(Tables(spark, tables_dir).landed_pages, _reporting(_store(spark, store), "player_prices"))


def extract_player_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw per-player rows of every valid landed grades page, grade texts as written."""
    return extract.extract_player_matches(Tables(spark, tables_dir).landed_pages)


def impute_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed grade rows after voiding, dropping and fallback rules."""
    return extract.impute_grades(Tables(spark, tables_dir).landed_pages)


def extract_roster_values(spark: SparkSession, tables_dir: str, store: Store | None = None) -> DataFrame:
    """Player values of every valid landed second-provider roster page."""
    return extract.extract_roster_values(Tables(spark, tables_dir).landed_pages, _reporting(_store(spark, store), "roster_values"))


def apply_overrides(spark: SparkSession, tables_dir: str, store: Store | None = None) -> DataFrame:
    """Coach fields and minutes played of each landed match entry after manual fixes."""
    t = Tables(spark, tables_dir)
    return extract.apply_overrides(t.landed_pages, t.match_fixes, _store(spark, store).write)


# --------------------------------------------------------------------------- ingest jobs


# --------------------------------------------------------------------------- loading and quality

def upsert_last_wins(spark: SparkSession, tables_dir: str, store: Store | None = None) -> DataFrame:
    """All valid grade batches merged by key, newest load winning; written to its own path."""
    merged = staging.staged_grades(Tables(spark, tables_dir).grade_rows)
    return _store(spark, store).write(merged, "st_fpi_player_match_merged")


def grade_versions(spark: SparkSession, tables_dir: str, store: Store | None = None) -> DataFrame:
    """Every version of the staged grades with the load batches between which it was current."""
    valid = staging.valid_grade_rows(Tables(spark, tables_dir).grade_rows)
    return _store(spark, store).write(history.versions(valid, staging.GRADE_KEY), "st_fpi_player_match_versions")


def grade_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load batch and grade series, how far its grades lie from all earlier ones."""
    return drift.grade_drift(staging.valid_grade_rows(Tables(spark, tables_dir).grade_rows))


def validate_rows(spark: SparkSession, tables_dir: str, store: Store | None = None) -> DataFrame:
    """Each match row with the rules it breaks; valid and quarantined rows are written apart."""
    rows = Tables(spark, tables_dir).match_rows
    valid, quarantined = quality.split_valid(rows, quality.match_rules(rows.columns))
    s = _store(spark, store)
    s.write(valid, "match_rows_valid")
    s.write(quarantined, "match_rows_quarantined")
    return quality.validate_rows(rows)


def audit_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate batch keys and orphan references; nothing is dropped."""
    t = Tables(spark, tables_dir)
    cal = t.calendar_rows
    day_ids = cal.select(
        F.concat(F.lit("S"), F.lpad(F.pmod("season_year_start", F.lit(100)).cast("string"), 2, "0"), F.lit("M"),
                 F.lpad(F.col("number").cast("string"), 2, "0")).alias("match_day_id")
    ).distinct()
    return quality.audit_keys(t.match_rows, t.grade_rows, day_ids)


def load_staging(spark: SparkSession, tables_dir: str, store: Store | None = None,
                 reset_on_drift: bool = False, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Every match batch applied in order: validated, bad rows quarantined, the rest upserted."""
    s = _store(spark, store)
    staged, quarantined = staging.load_match_batches(Tables(spark, tables_dir).match_rows, s.read("st_match"), reset_on_drift)
    s.write(quarantined, "quarantine_st_match")
    written = s.write(staged, "st_match").select(*staging.MATCH_COLUMNS)
    s.log(refresh_rows(spark, {"st_match": written}, run_time))
    return written


def save_rejected_batch(spark: SparkSession, tables_dir: str, store: Store | None = None) -> DataFrame:
    """Every match batch holding an invalid row, whole, with each row's reasons; also as CSV."""
    rejected = quality.save_rejected_batch(Tables(spark, tables_dir).match_rows)
    ordered = rejected.orderBy("ingest_seq", "row_pos")
    return _store(spark, store).write_csv(ordered, "recovery_match_rows.csv", single_file=False)


def log_refresh(spark: SparkSession, tables_dir: str, store: Store | None = None,
                run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """The refresh log with one new row per staged table, holding the table's total row count."""
    w = Warehouse(spark, tables_dir)
    counted = {
        "st_match_day": w.days,
        "st_match": w.matches,
        "st_fpi_player_match": w.grades,
        "st_fpi_player": w.snapshots,
        "st_fm_player": w.rosters,
    }
    new_rows = refresh_rows(spark, counted, run_time)
    s = _store(spark, store)
    if not s.exists("refresh_log"):
        s.log(w.tables.refresh_log)
    s.log(new_rows)
    return append_log_rows(w.tables.refresh_log, new_rows)


def table_freshness(spark: SparkSession, tables_dir: str,
                    now: dt.datetime = dt.datetime(2024, 12, 15, 12, 0, 0),
                    since: dt.datetime = dt.datetime(2024, 12, 10, 0, 0, 0)) -> DataFrame:
    """Per warehouse table: last refresh, whether it was today, whether since a given time."""
    return freshness_of(spark, Tables(spark, tables_dir).refresh_log, now, since)


def changed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches loaded in several batches and whether the score moved between first and last."""
    rows = Tables(spark, tables_dir).match_rows
    return quality.changed_keys(quality.keep_valid(rows, quality.match_rules(rows.columns)))


def rejection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade rows breaking each validation rule."""
    return quality.rejection_summary(Tables(spark, tables_dir).grade_rows)


# --------------------------------------------------------------------------- dimensions and facts

def dm_season(spark: SparkSession, tables_dir: str, store: Store | None = None,
              run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Seasons from the staged match days; upserted into the season table and logged."""
    w = Warehouse(spark, tables_dir)
    return _write_and_log(spark, store, "dm_season", w.seasons, ["season_id"], run_time)


def dm_match_day(spark: SparkSession, tables_dir: str, store: Store | None = None,
                 run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Match days joined to their seasons; upserted into the match-day table and logged."""
    w = Warehouse(spark, tables_dir)
    return _write_and_log(spark, store, "dm_match_day", w.match_days, ["match_day_id"], run_time)


def _write_and_log(spark: SparkSession, store: Store | None, name: str, df: DataFrame, keys: list[str],
                   run_time: dt.datetime) -> DataFrame:
    """Upsert ``df`` into the stored table of that name (new keys added, existing replaced)."""
    s = _store(spark, store)
    stored = s.read(name)
    merged = df if stored is None else staging.upsert(stored, df.select(*stored.columns), keys)
    written = s.write(merged, name)
    s.log(refresh_rows(spark, {name: written}, run_time))
    return written


def dm_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teams seen at home in staged matches, with their smallest name."""
    return Warehouse(spark, tables_dir).teams


def dm_coach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coaches of staged matches keyed by their 4+4 letter id."""
    return Warehouse(spark, tables_dir).coaches


def dm_player(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player codes with their name, price-list names first."""
    return Warehouse(spark, tables_dir).players


def dm_data_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The providers that grades and roles refer to."""
    return Warehouse(spark, tables_dir).data_sources


def ft_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match fact with both coach ids resolved by name and surname."""
    return Warehouse(spark, tables_dir).ft_match


def ft_player_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per appearance with counters, flags and the weighted fantasy bonus."""
    return Warehouse(spark, tables_dir).player_match


def ft_player_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each appearance's grade, one row per grade series."""
    return Warehouse(spark, tables_dir).player_grade


def ft_player_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role per player, season and provider."""
    return Warehouse(spark, tables_dir).roles


def coach_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct coaches that collapse onto one coach id, and which one the dimension keeps."""
    return warehouse.coach_key_collisions(Warehouse(spark, tables_dir).matches)


def skipped_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged matches the match fact loses because a coach does not resolve."""
    w = Warehouse(spark, tables_dir)
    return warehouse.skipped_matches(w.matches, w.coaches)


def team_id_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team names in grades whose derived id is not a known team."""
    w = Warehouse(spark, tables_dir)
    return warehouse.team_id_mismatches(w.grades, w.teams)


# --------------------------------------------------------------------------- gaps and snapshots

def current_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest season not yet completed (one row; NULL when there is none)."""
    return Warehouse(spark, tables_dir).season


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price-list rows of the newest load only."""
    return staging.latest_rows(Warehouse(spark, tables_dir).snapshots)


def pending_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed seasons whose calendar must be fetched again."""
    w = Warehouse(spark, tables_dir)
    listed = extract.newest_home_seasons(w.tables.landed_pages)
    return gaps.pending_seasons(listed, w.seasons, w.days, w.weights).select("season_year_start", "season_code")


def pending_match_days(spark: SparkSession, tables_dir: str, limit: int = 380) -> DataFrame:
    """Match days whose match pages must be fetched."""
    w = Warehouse(spark, tables_dir)
    return gaps.pending_match_days(w.match_days, w.matches, limit)


def pending_price_seasons(spark: SparkSession, tables_dir: str, from_year: int = 2015, limit: int = 37) -> DataFrame:
    """Seasons whose price list must be fetched."""
    w = Warehouse(spark, tables_dir)
    return gaps.pending_price_seasons(w.seasons, w.snapshots, from_year, limit)


def incomplete_grade_days(spark: SparkSession, tables_dir: str, from_year: int = 2015, min_teams: int = 20,
                          min_players: int = 240, limit: int = 1) -> DataFrame:
    """Completed match days whose grades look incomplete."""
    w = Warehouse(spark, tables_dir)
    return gaps.incomplete_grade_days(w.match_days, w.seasons, w.grades, from_year, min_teams, min_players, limit)


def grade_day_coverage(spark: SparkSession, tables_dir: str, from_year: int = 2015) -> DataFrame:
    """Teams, players and rows graded per completed match day."""
    w = Warehouse(spark, tables_dir)
    return gaps.grade_day_coverage(w.match_days, w.seasons, w.grades, from_year)


def landing_worklist(spark: SparkSession, tables_dir: str, match_day_limit: int = 380, price_season_limit: int = 37,
                     grade_day_limit: int = 1) -> DataFrame:
    """Everything the next run must fetch, as (feed, item, rank); each limit is the length of one feed's list."""
    w = Warehouse(spark, tables_dir)
    listed = extract.newest_home_seasons(w.tables.landed_pages)
    return gaps.landing_worklist(
        gaps.pending_seasons(listed, w.seasons, w.days, w.weights),
        gaps.pending_match_days(w.match_days, w.matches, limit=match_day_limit),
        gaps.pending_price_seasons(w.seasons, w.snapshots, limit=price_season_limit),
        gaps.incomplete_grade_days(w.match_days, w.seasons, w.grades, limit=grade_day_limit),
    )


def player_form(spark: SparkSession, tables_dir: str, series: str = "FPI", window: int = 5) -> DataFrame:
    """Each appearance with the player's rolling mean fanta grade over their last five."""
    w = Warehouse(spark, tables_dir)
    return reports.player_form(w.player_match, w.player_grade, w.match_days, series, window)


def coach_tenures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive matches in which one coach led a team, per season."""
    w = Warehouse(spark, tables_dir)
    return reports.coach_tenures(warehouse.ft_match(w.matches, w.coaches, "left"), w.match_days)


def head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season and pair of teams, their completed matches against each other."""
    w = Warehouse(spark, tables_dir)
    return reports.head_to_head(w.matches, w.match_days)


def value_for_money(spark: SparkSession, tables_dir: str, series: str = "FPI") -> DataFrame:
    """Per player and season, fanta points per credit of the season's newest listed price."""
    w = Warehouse(spark, tables_dir)
    return reports.value_for_money(w.player_match, w.player_grade, w.match_days, w.snapshots, series)


def best_eleven(spark: SparkSession, tables_dir: str, series: str = "FPI") -> DataFrame:
    """Per match day, the highest-graded eleven in a valid formation."""
    w = Warehouse(spark, tables_dir)
    return reports.best_eleven(w.player_match, w.player_grade, w.appearances, series)


def grade_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season and player, the mean gaps between the three grade series."""
    w = Warehouse(spark, tables_dir)
    return reports.grade_agreement(w.player_grade, w.match_days)


def home_away_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season and team, the home and away records separately."""
    w = Warehouse(spark, tables_dir)
    return reports.home_away_split(w.matches, w.match_days)


def keeper_clean_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season and goalkeeper, clean sheets and goals conceded."""
    w = Warehouse(spark, tables_dir)
    return reports.keeper_clean_sheets(w.appearances, w.match_days)


def league_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standings of every season from the completed staged matches."""
    w = Warehouse(spark, tables_dir)
    return reports.league_table(w.matches, w.match_days)


def team_ratings(spark: SparkSession, tables_dir: str, store: Store | None = None) -> DataFrame:
    """Elo rating of every team after each date on which it played, over all seasons."""
    return ratings.team_ratings(Warehouse(spark, tables_dir).matches, _store(spark, store).write)


def listed_at_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every appearance with the player's price, role and team as listed on the day."""
    w = Warehouse(spark, tables_dir)
    return listings.listed_at_match(w.appearances, w.matches, w.snapshots)


def late_goals(spark: SparkSession, tables_dir: str, from_minute: int = 76) -> DataFrame:
    """Per season and team, late goals and the points they won or cost."""
    w = Warehouse(spark, tables_dir)
    return match_goals.late_goals(w.matches, w.tables.event_rows, from_minute)


def half_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season and team, the record in first and in second halves."""
    w = Warehouse(spark, tables_dir)
    return match_goals.half_form(w.matches, w.tables.event_rows)


def reconcile_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sides of completed matches whose score differs from the goals credited to players."""
    w = Warehouse(spark, tables_dir)
    return match_goals.reconcile_scores(w.matches, w.player_match)


def forecast_grades(spark: SparkSession, tables_dir: str, year: int = 2024, series: str = "FPI") -> DataFrame:
    """Each appearance of a season with the fanta grade that earlier match days let expect."""
    w = Warehouse(spark, tables_dir)
    return reports.forecast_grades(w.player_match, w.player_grade, w.match_days, w.seasons, year, series)


def team_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players whose price-list team changed between consecutive snapshots of a season."""
    return reports.team_moves(quality.keep_valid(Tables(spark, tables_dir).price_rows, quality.price_rules()))


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each player's current price moved across the kept snapshots of a season."""
    return reports.price_history(Warehouse(spark, tables_dir).snapshots)


def roster_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players who joined or left between the two newest roster loads of the current season."""
    w = Warehouse(spark, tables_dir)
    rosters = staging.roster_snapshots(w.tables.roster_rows, require_team=False, require_role=True)
    return reports.roster_changes(rosters, w.season)


def price_levels(spark: SparkSession, tables_dir: str, penalty: float = 20.0) -> DataFrame:
    """Periods in which each player's price kept a steady level, over all seasons."""
    return levels.price_levels(Warehouse(spark, tables_dir).snapshots, penalty)


def expected_goals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goals that each side of a completed match was to be expected to score, by both teams' season."""
    return strength.expected_goals(Warehouse(spark, tables_dir).matches)


def schedule_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strength of every team of a season and of the opponents that it has met so far."""
    return strength.schedule_strength(Warehouse(spark, tables_dir).matches)


def keeper_pairs(spark: SparkSession, tables_dir: str, year: int = 2023, series: str = "FPI") -> DataFrame:
    """Every goalkeeper of a season with the partner whose good days best fill the bad ones."""
    w = Warehouse(spark, tables_dir)
    in_goal = w.appearances.filter("role = 'G'")
    bonus = warehouse.ft_player_match(w.grades, w.weights, in_goal)
    grades = warehouse.ft_player_grade(w.grades, in_goal).filter(F.col("data_source_id") == series)
    season = w.match_days.join(w.seasons.filter(F.col("year_start") == year).select("season_id"), "season_id", "left_semi")
    scores = (
        bonus.join(grades, warehouse.APPEARANCE_KEY).join(season.select("match_day_id"), "match_day_id")
        .select("player_id", "match_day_id", (F.col("grade") + F.col("fanta_bonus_total")).alias("score"))
    )
    return keepers.keeper_pairs(_store(spark, None).write(scores, "keeper_scores"))


# --------------------------------------------------------------------------- player linkage

def match_name_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First linkage pass: equal team, lower-cased name and role."""
    return Warehouse(spark, tables_dir).link_passes[0]


def match_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second linkage pass: equal team and lower-cased name, any role."""
    return Warehouse(spark, tables_dir).link_passes[1]


def match_fuzzy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Third linkage pass: greedy best partial name score per team, at least 80."""
    return Warehouse(spark, tables_dir).link_passes[2]


def link_players(spark: SparkSession, tables_dir: str, store: Store | None = None,
                 run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Current-season links; the link table keeps other seasons' links and replaces this one's."""
    w = Warehouse(spark, tables_dir)
    s = _store(spark, store)
    links = s.write(w.links, "player_links_current")
    stored = s.read("st_player_cross_source_mapping")
    table = links if stored is None else linkage.merge_links(stored, links, w.season)
    written = s.write(table, "st_player_cross_source_mapping")
    s.write(linkage.unmatched_players(w.fm_valid, w.fm, links), "unmatched_players")
    s.log(refresh_rows(spark, {"st_player_cross_source_mapping": written}, run_time))
    return links


def unmatched_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current second-provider players that no linkage pass linked."""
    return Warehouse(spark, tables_dir).unmatched


# --------------------------------------------------------------------------- reports

def player_season_stats(spark: SparkSession, tables_dir: str, year: int = 2023, series: str = "FPI") -> DataFrame:
    """Per player, one season's appearances, sums, means and half-season splits."""
    return Warehouse(spark, tables_dir).player_season_stats(year, series)


def player_season_stats_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The season report for every season and grade series at once."""
    return Warehouse(spark, tables_dir).player_season_stats_all()


def auction_sheet(spark: SparkSession, tables_dir: str, year: int = 2023, series: str = "FPI") -> DataFrame:
    """Newest roster with each linked player's season statistics, sorted for an auction."""
    return Warehouse(spark, tables_dir).auction_sheet(year, series)


def auction_squad(spark: SparkSession, tables_dir: str, budget: int = 250) -> DataFrame:
    """The full squad of the auction sheet with the most points of last season that the budget buys."""
    return squad.auction_squad(Warehouse(spark, tables_dir).auction_sheet(), budget)


def export_auction_sheet(spark: SparkSession, tables_dir: str, store: Store | None = None,
                         year: int = 2023, series: str = "FPI") -> DataFrame:
    """The auction sheet written as auction_sheet.csv with a header; returns the file read back."""
    sheet = Warehouse(spark, tables_dir).auction_sheet(year, series)
    return _store(spark, store).write_csv(sheet, "auction_sheet.csv")


def export_reports(spark: SparkSession, tables_dir: str, store: Store | None = None) -> DataFrame:
    """Every report written as <report>.csv; returns one row per report with its data rows."""
    w = Warehouse(spark, tables_dir)
    s = _store(spark, store)
    written = {
        "auction_sheet": s.write_csv(w.auction_sheet(), "auction_sheet.csv"),
        "player_season_stats": s.write_csv(w.player_season_stats().orderBy("player_id"), "player_season_stats.csv"),
    }
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(name).alias("report"), F.lit(f"{name}.csv").alias("file_name"), "rows_written")
        for name, df in written.items()
    ]
    return parts[0].unionByName(parts[1])


# --------------------------------------------------------------------------- whole runs

def refresh_warehouse(spark: SparkSession, tables_dir: str, tables: list[str] | None = None,
                      store: Store | None = None, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Rebuild the chosen dimensions, facts and links (all by default) from the staged tables.

    Returns the refresh-log rows of the run: one per written table with its row count.
    """
    return Warehouse(spark, tables_dir).refresh(_store(spark, store), tables, run_time)


def refresh_with_upstream(spark: SparkSession, tables_dir: str, tables: tuple[str, ...] = ("ft_match", "ft_player_role"),
                          store: Store | None = None, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Refresh the chosen tables and everything that they are built from, each once and after its sources.

    Returns one row per refreshed table: its position in the order of refresh and its rows.
    """
    order = with_sources(list(tables))
    log = Warehouse(spark, tables_dir).refresh(_store(spark, store), order, run_time)
    position = F.array_position(F.array(*map(F.lit, order)), F.col("table_name")).cast("int")
    return log.select("table_name", position.alias("position"), "rows_number")
