"""The warehouse as lazily composed DataFrames over one folder of extracted tables.

Each property is a logical plan, built once per ``Warehouse`` and shared by the jobs that
need it; nothing is computed until a job's result is written or collected. ``refresh``
writes the chosen tables in dependency order, each read back from storage before the next
table uses it, so later tables start from written files instead of re-deriving staging.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.operators import gaps, linkage, reports, staging, warehouse
from pitchline.operators.refresh_log import WAREHOUSE_TABLES, refresh_rows
from pitchline.sources.store import Store, checkpoint_root
from pitchline.sources.tables import Tables


def small_dimension(df: DataFrame) -> DataFrame:
    """Compute a small, widely used table once and cut its lineage.

    Seasons, match days and the current season are bounded by the calendar (a few hundred
    rows whatever the data volume), and the linkage inputs by one roster load of one season;
    each feeds many later steps, which would otherwise re-derive it from staging every time.
    The rows go to the session's shared checkpoint folder, so they survive the loss of an
    executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


class Warehouse:
    """Staged tables, dimensions, facts, links and reports of one folder of extracted tables.

    Any of the staged inputs can be replaced (for example by tables an ingest job wrote)
    by passing them as keyword arguments.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, **staged: DataFrame):
        self.spark = spark
        self.tables = Tables(spark, tables_dir)
        self._given = set(staged)
        for name, df in staged.items():
            self.__dict__[name] = df

    # Staged tables
    @cached_property
    def days(self) -> DataFrame:
        return staging.staged_days(self.tables.calendar_rows)

    @cached_property
    def matches(self) -> DataFrame:
        return staging.staged_matches(self.tables.match_rows)

    @cached_property
    def grades(self) -> DataFrame:
        return staging.staged_grades(self.tables.grade_rows)

    @cached_property
    def snapshots(self) -> DataFrame:
        return staging.price_snapshots(self.tables.price_rows)

    @cached_property
    def rosters(self) -> DataFrame:
        """Roster snapshots: known role, value above 0, team present."""
        return staging.roster_snapshots(self.tables.roster_rows, require_team=True, require_role=True)

    @cached_property
    def weights(self) -> DataFrame:
        return self.tables.bonus_weights

    # Dimensions and facts
    @cached_property
    def seasons(self) -> DataFrame:
        return small_dimension(warehouse.dm_season(self.days))

    @cached_property
    def match_days(self) -> DataFrame:
        return small_dimension(warehouse.dm_match_day(self.days, self.seasons))

    @cached_property
    def teams(self) -> DataFrame:
        return warehouse.dm_team(self.matches)

    @cached_property
    def coaches(self) -> DataFrame:
        return warehouse.dm_coach(self.matches)

    @cached_property
    def ft_match(self) -> DataFrame:
        return warehouse.ft_match(self.matches, self.coaches)

    @cached_property
    def appearances(self) -> DataFrame:
        """One row per appearance; built from the extracted batches in one aggregation unless
        a staged grade table was given."""
        if "grades" in self._given:
            return warehouse.appearances(self.grades)
        valid = staging.valid_grade_rows(self.tables.grade_rows)
        return warehouse.appearances_from_batches(valid)

    @cached_property
    def player_match(self) -> DataFrame:
        return warehouse.ft_player_match(self.grades, self.weights, self.appearances)

    @cached_property
    def player_grade(self) -> DataFrame:
        return warehouse.ft_player_grade(self.grades, self.appearances)

    @cached_property
    def players(self) -> DataFrame:
        return warehouse.dm_player(self.grades, self.snapshots, self.match_days, self.seasons)

    @cached_property
    def data_sources(self) -> DataFrame:
        return warehouse.dm_data_source(self.spark)

    @cached_property
    def roles(self) -> DataFrame:
        rosters = staging.roster_snapshots(self.tables.roster_rows, require_team=False, require_role=True)
        return warehouse.ft_player_role(self.grades, self.match_days, self.snapshots, rosters)

    # Current season and linkage
    @cached_property
    def season(self) -> DataFrame:
        return small_dimension(gaps.current_season(self.seasons))

    @cached_property
    def fm_valid(self) -> DataFrame:
        """Roster rows the linkage reads: value above 0, any role, team may be missing."""
        return staging.roster_snapshots(self.tables.roster_rows, require_team=False, require_role=False)

    @cached_property
    def fpi(self) -> DataFrame:
        """The price list the linkage reads: one load of the current season, computed once."""
        return small_dimension(linkage.fpi_side(self.snapshots, self.season))

    @cached_property
    def fm(self) -> DataFrame:
        """The roster the linkage reads: one load of the current season, computed once."""
        return small_dimension(linkage.fm_side(self.fm_valid.filter(F.col("team_id").isNotNull()), self.season))

    @cached_property
    def link_passes(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return linkage.link_passes(self.fpi, self.fm)

    @cached_property
    def links(self) -> DataFrame:
        first, second, third = self.link_passes
        return (
            first.unionByName(second).unionByName(third.drop("score"))
            .crossJoin(F.broadcast(self.season))
            .select("season_id", "code_fpi", "code_fm")
        )

    @cached_property
    def unmatched(self) -> DataFrame:
        return linkage.unmatched_players(self.fm_valid, self.fm, self.links)

    # Reports
    def player_season_stats(self, year: int = 2023, series: str = "FPI") -> DataFrame:
        return reports.player_season_stats(self.player_match, self.player_grade, self.match_days, self.seasons,
                                           year, series)

    def player_season_stats_all(self) -> DataFrame:
        return reports.player_season_stats_all(self.player_match, self.player_grade, self.match_days)

    def auction_roster(self) -> DataFrame:
        """Valid roster rows with a team at the table-wide newest load."""
        return staging.latest_rows(self.fm_valid.filter(F.col("team_id").isNotNull()))

    def auction_sheet(self, year: int = 2023, series: str = "FPI") -> DataFrame:
        return reports.auction_sheet(self.auction_roster(), self.links, self.player_season_stats(year, series))

    # Writing
    def table(self, name: str) -> DataFrame:
        """A warehouse table by its stored name."""
        return {
            "st_match_day": lambda: self.days,
            "st_match": lambda: self.matches,
            "st_fpi_player_match": lambda: self.grades,
            "st_fpi_player": lambda: self.snapshots,
            "st_fm_player": lambda: self.rosters,
            "dm_season": lambda: self.seasons,
            "dm_match_day": lambda: self.match_days,
            "dm_team": lambda: self.teams,
            "dm_coach": lambda: self.coaches,
            "ft_match": lambda: self.ft_match,
            "dm_player": lambda: self.players,
            "dm_data_source": lambda: self.data_sources,
            "ft_player_role": lambda: self.roles,
            "ft_player_grade": lambda: self.player_grade,
            "ft_player_match": lambda: self.player_match,
            "st_player_cross_source_mapping": lambda: self.links,
        }[name]()

    def refresh(self, store: Store, tables: list[str] | None = None,
                run_time: dt.datetime | None = None) -> DataFrame:
        """Write the chosen tables (by default all but the staged ones) in dependency order and log each.

        Each written table replaces its lazy plan, so tables that depend on it read the
        written files. Returns one row per written table with its row count.
        """
        run_time = run_time or dt.datetime.now().replace(microsecond=0)
        chosen = [t for t in WAREHOUSE_TABLES if t in (REFRESH_ORDER if tables is None else tables)]
        unknown = set(tables or []) - set(WAREHOUSE_TABLES)
        if unknown:
            raise ValueError(f"unknown warehouse tables: {sorted(unknown)}")
        written: dict[str, DataFrame] = {}
        for name in chosen:
            df = self.table(name)
            if name in SEASON_PARTITIONED:
                stored = df.withColumn(PARTITION_COLUMN, F.substring("match_day_id", 1, 3))
                df = store.write(stored, name, [PARTITION_COLUMN]).drop(PARTITION_COLUMN)
            else:
                df = store.write(df, name)
            self.__dict__[_PROPERTY_OF[name]] = df
            written[name] = df
        if not written:
            return self.spark.createDataFrame([], "table_name string, datetime_updated timestamp_ntz, rows_number bigint")
        log_rows = refresh_rows(self.spark, written, run_time)
        store.log(log_rows)
        return log_rows


# Warehouse tables in the order a full refresh writes them: each after the tables it reads.
REFRESH_ORDER = [
    "dm_season", "dm_match_day", "dm_team", "dm_coach", "ft_match", "dm_player", "dm_data_source",
    "ft_player_role", "ft_player_grade", "ft_player_match", "st_player_cross_source_mapping",
]

# The tables that each table is built from; those not named here are built from extracted records alone.
SOURCES = {
    "dm_season": ["st_match_day"],
    "dm_match_day": ["st_match_day", "dm_season"],
    "dm_team": ["st_match"],
    "dm_coach": ["st_match"],
    "ft_match": ["st_match", "dm_coach"],
    "dm_player": ["st_fpi_player_match", "st_fpi_player"],
    "ft_player_match": ["st_fpi_player_match"],
    "ft_player_grade": ["st_fpi_player_match"],
    "ft_player_role": ["st_fpi_player_match", "st_fpi_player", "st_fm_player", "dm_match_day"],
    "st_player_cross_source_mapping": ["st_fpi_player", "st_fm_player", "dm_season"],
}


def with_sources(tables: list[str]) -> list[str]:
    """The given tables and all that they are built from, directly or not, each once and after its sources."""
    needed, open_tables = set(), list(tables)
    while open_tables:
        table = open_tables.pop()
        if table not in WAREHOUSE_TABLES:
            raise ValueError(f"unknown warehouse table: {table}")
        if table not in needed:
            needed.add(table)
            open_tables += SOURCES.get(table, [])
    return [t for t in WAREHOUSE_TABLES if t in needed]


# Facts are stored in one folder per season (the season id heads every match-day id, S23M01),
# so a reader filtering on a season reads only that folder. A day per folder would leave
# hundreds of small folders per table, since the number of days does not grow with the data.
SEASON_PARTITIONED = {"ft_match", "ft_player_match", "ft_player_grade"}
PARTITION_COLUMN = "season_id"

_PROPERTY_OF = {
    "st_match_day": "days", "st_match": "matches", "st_fpi_player_match": "grades", "st_fpi_player": "snapshots",
    "st_fm_player": "rosters",
    "dm_season": "seasons", "dm_match_day": "match_days", "dm_team": "teams", "dm_coach": "coaches",
    "ft_match": "ft_match", "dm_player": "players", "dm_data_source": "data_sources", "ft_player_role": "roles",
    "ft_player_grade": "player_grade", "ft_player_match": "player_match", "st_player_cross_source_mapping": "links",
}
