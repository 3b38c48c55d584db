"""Extractors: landed pages to typed records, on the executors.

Every extractor works in two layers:

* a **page table**: one row per landed page with its context columns, a typed ``entries``
  array and an ``error`` text (NULL when the page is valid). Page validity is decided with
  higher-order functions (``exists``, ``filter``) on the page's own array, so it needs no
  shuffle: a page and its entries never leave the task that read them.
* the **rows**: ``posexplode`` of the entries of valid pages, position counted from 1.

JSON pages are read with ``from_json``, leaves as strings and typed with ``try_cast`` (a bad
cast must mark the page invalid, not fail the job). HTML pages are read by the small readers
of ``html_pages`` inside ``mapInArrow``, which emit raw texts; typing happens here.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from pitchline.functions.columns import (
    DAY_STATUS_MAP,
    MATCH_DAY_ID_PATTERN,
    MATCH_STATUS_MAP,
    collapse_whitespace,
    decimal_comma,
    decimal_number,
    is_one_json_value,
    json_value,
    map_lookup,
    minutes_played,
    player_code_from_url,
    role_code,
    title_case,
)
from pitchline.operators.quality import COUNTERS, FLAGS, GRADE_COLUMNS, match_rules
from pitchline.operators.staging import MATCH_COLUMNS
from pitchline.sources import html_pages

PAGE_COLUMNS = ["page_id", "feed", "season_code", "season_id", "match_day_id", "load_ts", "ingest_seq"]


#: What an extractor does with its page table, valid and invalid pages alike, before it takes the rows from it.
Keep = Callable[[DataFrame], DataFrame]


def same(pages: DataFrame) -> DataFrame:
    return pages


def feed_pages(landed: DataFrame, feed: str) -> DataFrame:
    """Landed pages of one feed; the filter reaches the Parquet scan.

    Pages compress so well that a task can need several gigabytes of memory to read a file of 100 MB, whatever the feed. So
    only a quarter of the cores read at a time.
    """
    return by_few_readers(landed.filter(F.col("feed") == feed).select(*PAGE_COLUMNS, "body"))


def by_few_readers(pages: DataFrame) -> DataFrame:
    """Landed pages, read by a quarter of the cores at a time."""
    return pages.coalesce(max(1, pages.sparkSession.sparkContext.defaultParallelism // 4))


def without_grades(landed: DataFrame, materialize: Materialize) -> DataFrame:
    """A copy of the pages of all feeds but grades, for jobs that read several feeds.

    Landed files mix the feeds, and whoever reads one feed unpacks the pages of all. Most of that are grades pages. They are
    read once and stay where they are; the others are a small table, and each feed is soon read from it.
    """
    others = landed.filter(F.col("feed") != "grades").select(*PAGE_COLUMNS, "body")
    return materialize(by_few_readers(others), "landed_pages_without_grades")


def dealt_out(pages: DataFrame) -> DataFrame:
    """Pages spread over all cores after they are read.

    Spark drops a limit on the readers that a shuffle follows at once, so the shuffle goes by a column computed in between.
    """
    return pages.withColumn("_deal", F.xxhash64("page_id")).repartition("page_id", "_deal").drop("_deal")


def _with_error(df: DataFrame, checks: list[tuple[Column, str]]) -> DataFrame:
    """Set ``error`` to the first failing check's text, keeping an earlier error."""
    error = F.col("error")
    for broken, text in checks:
        error = F.coalesce(error, F.when(broken, F.lit(text)))
    return df.withColumn("error", error)


def explode_entries(pages: DataFrame, keep: list[str]) -> DataFrame:
    """Rows of the valid pages: one per entry, ``position`` from 1."""
    valid = pages.filter(F.col("error").isNull())
    exploded = valid.select(*keep, F.posexplode("entries").alias("_pos", "_e"))
    return exploded.select(*keep, (F.col("_pos") + 1).cast("int").alias("position"), "_e.*")


# --------------------------------------------------------------------------- HTML pages

# Pages that a worker turns into one Arrow batch.
PAGES_AT_ONCE = 8


def _read_html(pages: DataFrame, reader: Callable[[str], tuple[list[dict], str | None]],
               fields: list[str]) -> DataFrame:
    """Run an HTML reader over each page in a Python worker; one output row per page.

    Files hold many pages, so the tasks that read them deal the pages out to all cores first. The worker receives
    Arrow batches: only the body text is turned into Python strings, and the context columns pass
    through as the same Arrow arrays, so their types and NULLs are kept exactly and no join back
    is needed.
    """
    context = [f for f in pages.schema.fields if f.name != "body"]
    entry_type = StructType([StructField(name, StringType()) for name in fields])
    schema = StructType(context + [StructField("entries", ArrayType(entry_type)), StructField("error", StringType())])
    names = [f.name for f in context]
    at_once = PAGES_AT_ONCE

    def read(batches):
        import pyarrow as pa

        for batch in (b.slice(first, at_once) for b in batches for first in range(0, b.num_rows, at_once)):
            values, ends, errors = [[] for _ in fields], [0], []
            for body in batch.column("body"):
                try:
                    found, error = reader(body.as_py())
                except Exception as exc:
                    found, error = [], f"unreadable page: {type(exc).__name__}"
                for name, texts in zip(fields, values):
                    texts += [None if (v := e.get(name)) is None else str(v) for e in found]
                ends.append(ends[-1] + len(found))
                errors.append(error)
            entries = pa.StructArray.from_arrays([pa.array(texts, type=pa.string()) for texts in values], names=fields)
            columns = [batch.column(n) for n in names]
            columns += [pa.ListArray.from_arrays(pa.array(ends, type=pa.int32()), entries), pa.array(errors, type=pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "entries", "error"])

    return dealt_out(pages).mapInArrow(read, schema)


def _typed_home_pages(pages: DataFrame) -> DataFrame:
    """Home pages with their season options typed: (season_year_start, season_code)."""
    parsed = _read_html(pages, html_pages.read_home_page, ["value", "text"])
    typed = parsed.withColumn("entries", F.transform("entries", lambda e: F.struct(
        F.substring(e["text"], 1, 4).try_cast("int").alias("season_year_start"),
        e["value"].try_cast("long").alias("season_code"),
    )))
    return _with_error(typed, [(
        F.exists("entries", lambda e: e["season_year_start"].isNull() | e["season_code"].isNull()),
        "non-integer year or code",
    )])


def home_pages(landed: DataFrame) -> DataFrame:
    """Every landed home page with its typed season options and an error text."""
    return _typed_home_pages(feed_pages(landed, "home"))


def extract_seasons(landed: DataFrame, keep: Keep = same) -> DataFrame:
    """One row per season option of each valid home page."""
    return explode_entries(keep(home_pages(landed)), ["page_id"]).select(
        "page_id", "position", "season_year_start", "season_code")


def newest_home_seasons(landed: DataFrame) -> DataFrame:
    """The season list of the newest home page (highest ingest_seq, then page_id).

    The result is one page's option list, so its size is bounded by a page, whatever the
    number of pages landed.
    """
    homes = feed_pages(landed, "home")
    newest = homes.agg(F.max(F.struct("ingest_seq", "page_id")).alias("_n")).select(
        F.col("_n.page_id").alias("page_id"))
    newest_page = homes.join(newest, "page_id", "left_semi")
    return explode_entries(_typed_home_pages(newest_page), ["page_id"]).select(
        "position", "season_year_start", "season_code")


PRICE_FIELDS = ["role", "href", "name", "team", "price_initial", "price_current"]


def price_pages(landed: DataFrame, strict: bool = False) -> DataFrame:
    """Price-list pages with typed player entries.

    A page is invalid with no rows, an unknown role or a non-numeric cell; ``strict`` adds
    the stored table's rules (code present, prices whole and not negative).
    """
    parsed = _read_html(feed_pages(landed, "prices"), html_pages.read_price_page, PRICE_FIELDS)
    typed = parsed.withColumn("entries", F.transform("entries", lambda e: F.struct(
        collapse_whitespace(e["team"]).alias("team_id"),
        collapse_whitespace(e["name"]).alias("name"),
        player_code_from_url(e["href"]).alias("code_fpi"),
        role_code(e["role"]).alias("role"),
        F.trim(e["price_initial"]).try_cast("int").alias("price_initial"),
        decimal_number(e["price_current"]).alias("price_current"),
    )))
    checks = [
        (F.exists("entries", lambda e: e["role"].isNull()), "unknown role"),
        (F.exists("entries", lambda e: e["price_initial"].isNull() | e["price_current"].isNull()),
         "non-numeric price"),
    ]
    if strict:
        checks += [
            (F.exists("entries", lambda e: e["code_fpi"].isNull()), "missing player code"),
            (F.exists("entries", lambda e: (e["price_initial"] < 0) | (e["price_current"] < 0)
                      | (e["price_current"] != F.floor(e["price_current"]))), "price not whole or negative"),
        ]
    return _with_error(typed, checks)


def extract_player_prices(landed: DataFrame, keep: Keep = same) -> DataFrame:
    rows = explode_entries(keep(price_pages(landed)), ["page_id", "season_id"])
    return rows.select("page_id", "position", "season_id", "team_id", "name", "code_fpi", "role",
                       "price_initial", "price_current")


GRADE_TEXTS = ["fpi_grade_text", "fpi_fanta_text", "ita_grade_text", "ita_fanta_text", "st_grade_text",
               "st_fanta_text"]
COUNTER_FIELDS = list(html_pages.COUNTER_TITLES)
FLAG_FIELDS = list(html_pages.FLAG_MARKERS)
GRADE_FIELDS = ["team_name", "name", "href", "role", *GRADE_TEXTS, *COUNTER_FIELDS, *FLAG_FIELDS]


def _grade_numbers(e: Column) -> list[Column]:
    """The grade texts of a row as numbers (``fpi_grade`` from ``fpi_grade_text``)."""
    return [decimal_comma(e[t]).alias(t.removesuffix("_text")) for t in GRADE_TEXTS]


def grade_pages(landed: DataFrame, strict: bool = False) -> DataFrame:
    """Grades pages with typed raw player entries (grade texts kept as written).

    A page is invalid with an unknown role; ``strict`` adds player codes, grades and counters that are no numbers, and
    gives the entries their grades as numbers, too.
    """
    parsed = _read_html(feed_pages(landed, "grades"), html_pages.read_grades_page, GRADE_FIELDS)
    # Texts become numbers once, in the typed entries; the checks compare these with the texts.
    typed = parsed.withColumn("entries", F.transform("entries", lambda e: F.struct(
        collapse_whitespace(e["team_name"]).alias("team_name"),
        collapse_whitespace(e["name"]).alias("name"),
        player_code_from_url(e["href"]).alias("code_fpi"),
        role_code(e["role"]).alias("role"),
        *[e[t].alias(t) for t in GRADE_TEXTS],
        *[F.trim(e[c]).try_cast("int").alias(c) for c in COUNTER_FIELDS],
        *[e[f].cast("int").alias(f) for f in FLAG_FIELDS],
        *([*_grade_numbers(e), *[e[c].alias(f"{c}_text") for c in COUNTER_FIELDS]] if strict else []),
    )))
    checks = [(F.exists("entries", lambda e: e["role"].isNull()), "unknown role")]
    if strict:
        texts = [*GRADE_TEXTS, *[f"{c}_text" for c in COUNTER_FIELDS]]
        checks += [
            (F.exists("entries", lambda e: e["code_fpi"].isNull()), "missing player code"),
            (F.exists("entries", lambda e: reduce(Column.__or__, [
                e[t].isNotNull() & e[t.removesuffix("_text")].isNull() for t in texts])), "grade or counter is no number"),
        ]
    return _with_error(typed, checks)


def extract_player_matches(landed: DataFrame) -> DataFrame:
    rows = explode_entries(grade_pages(landed), ["page_id", "match_day_id"])
    return rows.select("page_id", "position", "match_day_id", "team_name", "name", "code_fpi", "role",
                       *GRADE_TEXTS, *COUNTER_FIELDS, *FLAG_FIELDS)


def _voided(text: Column) -> Column:
    return text.isin("55", "56")


def _missing_or_zero(x: Column) -> Column:
    return x.isNull() | (x == 0)


def imputed_grades(e: Column) -> dict[str, Column]:
    """Grades of one parsed row after voiding and fallbacks, by staged column name.

    The row has its grades as texts and as numbers.     A grade text of 55 or 56 voids its pair. The ITA fanta grade falls back to the ITA grade;
    FPI and ST values fall back to their ITA counterparts. A real 0 counts as missing.
    """
    def pair(series: str) -> tuple[Column, Column]:
        void = F.coalesce(_voided(e[f"{series}_grade_text"]), F.lit(False))
        return (F.when(~void, e[f"{series}_grade"]), F.when(~void, e[f"{series}_fanta"]))

    fpi_g, fpi_f = pair("fpi")
    ita_g, ita_f = pair("ita")
    st_g, st_f = pair("st")
    ita_f = F.when(_missing_or_zero(ita_f), ita_g).otherwise(ita_f)
    return {
        "fantacalcio_punto_it_grade": F.when(_missing_or_zero(fpi_g), ita_g).otherwise(fpi_g),
        "fantacalcio_punto_it_fanta_grade": F.when(_missing_or_zero(fpi_f), ita_f).otherwise(fpi_f),
        "italia_grade": ita_g,
        "italia_fanta_grade": ita_f,
        "statistical_grade": F.when(_missing_or_zero(st_g), ita_g).otherwise(st_g),
        "statistical_fanta_grade": F.when(_missing_or_zero(st_f), ita_f).otherwise(st_f),
        "goals_scored": e["open_play_goals"] + e["penalties_scored"],
    }


def impute_grades(landed: DataFrame) -> DataFrame:
    """Parsed grade rows after voiding, dropping (no ITA grade) and fallbacks."""
    rows = extract_player_matches(landed)
    rows = rows.select("*", *_grade_numbers(F.struct(*rows.columns)))
    imputed = imputed_grades(F.struct(*rows.columns))
    out = rows.select("page_id", "position", *[c.alias(name) for name, c in imputed.items()])
    return out.filter(F.col("italia_grade").isNotNull())


STAGED_GRADE_FIELDS = [
    "team_name", "name", "code_fpi", "role",
    "fantacalcio_punto_it_grade", "fantacalcio_punto_it_fanta_grade", "italia_grade", "italia_fanta_grade",
    "statistical_grade", "statistical_fanta_grade",
    "goals_scored", "goals_conceded", "own_goals", "penalties_scored", "penalties_missed", "penalties_saved",
    "assists", "yellow_card", "red_card", "subbed_in", "subbed_out",
]


def staged_grade_pages(landed: DataFrame) -> DataFrame:
    """Grades pages with entries in the staged table's form.

    A page with no row left, or with one that breaks a rule of the staged table, is invalid.
    """
    pages = grade_pages(landed, strict=True)

    def staged(e: Column) -> Column:
        imputed = imputed_grades(e)
        return F.struct(*[imputed.get(name, e[name]).alias(name) for name in STAGED_GRADE_FIELDS])

    staged_pages = pages.withColumn(
        "entries", F.filter(F.transform("entries", staged), lambda e: e["italia_grade"].isNotNull()))

    def breaks_rule(e: Column) -> Column:
        broken = [e[c].isNull() for c in STAGED_GRADE_FIELDS]
        broken += [~e[c].between(0, 10) for c in GRADE_COLUMNS] + [e[c] < 0 for c in COUNTERS] + [~e[c].isin(0, 1) for c in FLAGS]
        return F.coalesce(reduce(Column.__or__, broken), F.lit(False))

    return _with_error(staged_pages, [
        (F.size("entries") == 0, "no graded player"),
        (~F.coalesce(F.col("match_day_id").rlike(MATCH_DAY_ID_PATTERN), F.lit(False)), "no match day"),
        (F.exists("entries", breaks_rule), "entry breaks a table rule"),
    ])


# --------------------------------------------------------------------------- JSON pages

def season_pages(landed: DataFrame, strict: bool = False) -> DataFrame:
    """Season pages with their match days typed; the season year comes from the newest home page.

    ``strict`` adds the stored table's day-number range (1-38).
    """
    pages = feed_pages(landed, "season")
    schema = "struct<data: array<struct<id_category: string, description: string, category_status: string>>>"
    parsed = pages.select(*PAGE_COLUMNS, json_value("body", schema)["data"].alias("_data"))
    listed = newest_home_seasons(landed).select(
        F.col("season_code"), F.col("season_year_start").alias("_year"))
    # Several options may carry one code; the first listed wins so the join cannot multiply pages.
    listed = listed.groupBy("season_code").agg(F.min("_year").alias("_year"))
    joined = parsed.join(listed, "season_code", "left")
    typed = joined.select(
        *PAGE_COLUMNS, "_year", F.col("_data").isNull().alias("_bad_json"),
        F.transform("_data", lambda e: F.struct(
            F.col("season_code").alias("season_code_serie_a_api"),
            F.col("_year").alias("season_year_start"),
            e["id_category"].try_cast("long").alias("code_serie_a_api"),
            e["description"].try_cast("int").alias("number"),
            map_lookup(DAY_STATUS_MAP, e["category_status"]).alias("status"),
        )).alias("entries"),
        F.lit(None).cast("string").alias("error"),
    )
    checks = [
        (F.col("_bad_json"), "invalid JSON or no data array"),
        (F.exists("entries", lambda e: e["status"].isNull()), "unknown status"),
        (F.exists("entries", lambda e: e["code_serie_a_api"].isNull() | e["number"].isNull()), "non-integer field"),
        (F.col("_year").isNull(), "season code not listed"),
    ]
    if strict:
        checks.append((F.exists("entries", lambda e: ~e["number"].between(1, 38)), "day number out of range"))
    return _with_error(typed, checks).drop("_year", "_bad_json")


def extract_match_days(landed: DataFrame, keep: Keep = same) -> DataFrame:
    rows = explode_entries(keep(season_pages(landed)), ["page_id"])
    return rows.select("page_id", "position", "season_code_serie_a_api", "season_year_start", "code_serie_a_api",
                       "number", "status")


# Raw fields of a match-day entry that the staged match table is built from.
MATCH_RAW_FIELDS = [
    "match_id", "match_status", "date_time", "match_hm", "minutes_played",
    *[f"{side}_{f}" for side in ("home", "away") for f in (
        "team_short_name", "team_name", "goal", "penalty_goal", "schema", "coach_id", "coach_name",
        "coach_surname")],
]

# Raw fields that manual fixes are reported on: the six coach fields and the minutes played.
OVERRIDE_REPORT_FIELDS = [
    "home_coach_id", "home_coach_name", "home_coach_surname",
    "away_coach_id", "away_coach_name", "away_coach_surname", "minutes_played",
]


#: Writes a table under a name and reads it back, so that what reads it twice computes it once. For parsed pages it also keeps
#: filters on their values from the scan, where Spark would parse the pages of every feed to evaluate them.
Materialize = Callable[[DataFrame, str], DataFrame]


def match_day_entries(landed: DataFrame, materialize: Materialize | None = None) -> tuple[DataFrame, DataFrame]:
    """(page table with a JSON flag, one row per raw entry of a readable page with its fields as text).

    Pages are dealt out to all cores before they are parsed. Their entries are stored as rows of their own, since a page can hold
    thousands and readers take many rows at a time.
    """
    pages = dealt_out(feed_pages(landed, "match_day"))
    parsed = pages.select(*PAGE_COLUMNS, json_value("body", "struct<data: array<map<string,string>>>")["data"]
                          .alias("_data"))
    # A page without entries keeps one row, without a position.
    listed = parsed.select(*PAGE_COLUMNS, F.col("_data").isNull().alias("_bad_json"), F.posexplode_outer("_data").alias("_pos", "_entry"))
    listed = listed.select(*PAGE_COLUMNS, "_bad_json", (F.col("_pos") + 1).cast("int").alias("position"),
                           F.struct(*[F.col("_entry")[f].alias(f) for f in MATCH_RAW_FIELDS]).alias("raw"))
    if materialize is not None:
        listed = materialize(listed, "parsed_pages_match_day")
    entries = listed.filter(F.col("position").isNotNull()).select(*PAGE_COLUMNS, "position", "raw")
    return listed.filter(F.coalesce("position", F.lit(1)) == 1).select(*PAGE_COLUMNS, "_bad_json"), entries


def fixes_by_match(fixes: DataFrame) -> DataFrame:
    """Manual fixes as one map of field to value per match id (a repeated fix counts once)."""
    one_each = fixes.groupBy("match_id", "field").agg(F.max("value").alias("value"))
    return one_each.groupBy("match_id").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("_fix"))


def patched_entries(landed: DataFrame, fixes: DataFrame,
                    materialize: Materialize | None = None) -> tuple[DataFrame, DataFrame]:
    """Raw entries with fixed fields replaced; the fix table is joined by match id.

    The fix table is a hand-kept list; the join leaves the choice of a broadcast to Spark's
    size estimate rather than forcing one.
    """
    pages, entries = match_day_entries(landed, materialize)
    keyed = entries.withColumn("match_id", F.col("raw")["match_id"].try_cast("long"))
    joined = keyed.join(fixes_by_match(fixes), "match_id", "left")
    patched = joined.withColumn("raw", F.struct(*[
        F.coalesce(F.col("_fix")[f], F.col("raw")[f]).alias(f) for f in MATCH_RAW_FIELDS
    ])).drop("_fix")
    return pages, patched


def apply_overrides(landed: DataFrame, fixes: DataFrame, materialize: Materialize | None = None) -> DataFrame:
    """Coach fields and minutes played of every entry after the manual fixes, as text."""
    _, patched = patched_entries(landed, fixes, materialize)
    long = patched.select("page_id", "match_id", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col("raw")[f].alias("value")) for f in OVERRIDE_REPORT_FIELDS
    ])).alias("_f"))
    return long.select("page_id", "match_id", "_f.field", "_f.value")


def cleaned_match(raw: Column) -> list[Column]:
    """A patched raw match entry as the staged match columns (without the match-day id)."""
    out = [raw["match_id"].try_cast("long").alias("match_code_serie_a_api")]
    for side in ("home", "away"):
        out += [
            raw[f"{side}_team_short_name"].alias(f"{side}_team_id"),
            title_case(raw[f"{side}_team_name"]).alias(f"{side}_team_name"),
            F.trim(raw[f"{side}_goal"]).try_cast("int").alias(f"{side}_goals"),
            F.trim(raw[f"{side}_penalty_goal"]).try_cast("int").alias(f"{side}_penalty_goals"),
            F.replace(raw[f"{side}_schema"], F.lit(" "), F.lit("")).alias(f"{side}_schema"),
            raw[f"{side}_coach_id"].try_cast("long").alias(f"{side}_coach_code_serie_a_api"),
            title_case(raw[f"{side}_coach_name"]).alias(f"{side}_coach_name"),
            title_case(raw[f"{side}_coach_surname"]).alias(f"{side}_coach_surname"),
        ]
    out += [
        map_lookup(MATCH_STATUS_MAP, raw["match_status"]).alias("status"),
        F.substring(raw["date_time"], 1, 10).try_cast("date").alias("date"),
        raw["match_hm"].alias("time"),
        F.lit("UTC+2").alias("time_zone"),
        minutes_played(raw["minutes_played"]).alias("duration_minutes"),
    ]
    return out


def match_pages(landed: DataFrame, fixes: DataFrame, strict: bool = False,
                materialize: Materialize | None = None) -> tuple[DataFrame, DataFrame]:
    """(page table with errors, cleaned entries with page context).

    A page is invalid for unreadable JSON or an unknown status; ``strict`` also applies the
    staged match table's rules to every entry. Entry errors are rolled up per page with one
    small aggregation that Spark joins back by broadcast. ``materialize`` can
    write the parsed pages and the cleaned entries once, so the page verdicts and the rows both read them.
    """
    pages, patched = patched_entries(landed, fixes, materialize)
    cleaned = patched.select(*PAGE_COLUMNS, "position", *cleaned_match(F.col("raw")))
    if materialize is not None:
        cleaned = materialize(cleaned, "parsed_entries_match_day")
    broken = F.col("status").isNull().cast("int").alias("_unknown_status")
    rules = match_rules(MATCH_COLUMNS)
    rule_broken = F.lit(False)
    if strict:
        for r in rules:
            rule_broken = rule_broken | F.coalesce(r.broken, F.lit(False))
    per_page = cleaned.groupBy("page_id").agg(
        F.max(broken).alias("_unknown_status"), F.max(rule_broken.cast("int")).alias("_rule_broken"))
    with_checks = pages.join(per_page, "page_id", "left").withColumn("error", F.lit(None).cast("string"))
    checks = [
        (F.col("_bad_json"), "invalid JSON or no data array"),
        (F.col("_unknown_status") == 1, "unknown status"),
        (F.col("_rule_broken") == 1, "entry breaks a table rule"),
    ]
    page_table = _with_error(with_checks, checks).drop("_bad_json", "_unknown_status", "_rule_broken")
    return page_table, cleaned


EXTRACTED_MATCH_COLUMNS = [
    "page_id", "position", "match_day_id", "match_code_serie_a_api", "home_team_id", "home_team_name",
    "home_goals", "home_penalty_goals", "home_schema", "home_coach_name", "home_coach_surname", "away_team_id",
    "away_team_name", "away_goals", "away_penalty_goals", "away_schema", "away_coach_name", "away_coach_surname",
    "status", "date", "time", "duration_minutes",
]


def extract_matches(landed: DataFrame, fixes: DataFrame, keep: Keep = same,
                    materialize: Materialize | None = None) -> DataFrame:
    pages, cleaned = match_pages(landed, fixes, materialize=materialize)
    pages = keep(pages)
    valid = pages.filter(F.col("error").isNull()).select("page_id")
    return cleaned.join(valid, "page_id", "left_semi").select(*EXTRACTED_MATCH_COLUMNS)


ROSTER_SCHEMA = "struct<players: array<struct<id: string, name: string, team: string, role: string, value: string>>>"


def roster_pages(landed: DataFrame, strict: bool = False) -> DataFrame:
    """Second-provider roster pages with typed player entries.

    Invalid: unreadable JSON or an unknown role; ``strict`` adds value above 0 and a team.
    """
    pages = feed_pages(landed, "roster")
    parsed = pages.select(*PAGE_COLUMNS, json_value("body", ROSTER_SCHEMA)["players"].alias("_players"))
    typed = parsed.select(
        *PAGE_COLUMNS, F.col("_players").isNull().alias("_bad_json"),
        F.transform("_players", lambda e: F.struct(
            F.upper(F.substring(e["team"], 1, 3)).alias("team_id"),
            e["id"].try_cast("long").alias("code_fm"),
            e["name"].alias("name"),
            role_code(e["role"]).alias("role"),
            e["value"].try_cast("int").alias("value"),
        )).alias("entries"),
        F.lit(None).cast("string").alias("error"),
    )
    checks = [
        (F.col("_bad_json"), "invalid JSON or no players array"),
        (F.exists("entries", lambda e: e["role"].isNull()), "unknown role"),
    ]
    if strict:
        checks += [
            (F.exists("entries", lambda e: e["code_fm"].isNull()), "missing player code"),
            (F.exists("entries", lambda e: ~F.coalesce(e["value"] > 0, F.lit(False))), "value not above 0"),
            (F.exists("entries", lambda e: e["team_id"].isNull()), "missing team"),
        ]
    return _with_error(typed, checks).drop("_bad_json")


def extract_roster_values(landed: DataFrame, keep: Keep = same) -> DataFrame:
    rows = explode_entries(keep(roster_pages(landed)), ["page_id", "load_ts", "season_id"])
    return rows.select("page_id", "position", "load_ts", "season_id", "team_id", "code_fm", "name", "role", "value")


def page_errors(pages: DataFrame) -> DataFrame:
    """The page-level view every extractor shares: (page_id, ingest_seq, feed, invalid, error)."""
    return pages.select("page_id", "ingest_seq", "feed", F.col("error").isNotNull().alias("invalid"), "error")


def invalid_reason() -> Column:
    """Why a page with an ``error`` cannot be loaded, in one word, from its ``feed``, ``body`` and ``error``."""
    whole = F.coalesce(is_one_json_value("body"), F.lit(False))
    unreadable = (F.col("feed").isin("season", "match_day", "roster") & ~whole) | (F.col("error") == "no season selector")
    return (F.when(unreadable, "unreadable")
            .when(F.col("error").isin("no player rows", "no graded player"), "empty")
            .otherwise("bad_value"))
