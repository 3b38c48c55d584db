"""Scalar rules as built-in Column expressions (no Python UDFs).

Every function takes and returns ``pyspark.sql.Column`` so callers can use it in
``select``/``withColumn`` and keep the work inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII letters only: identifiers are upper-cased the way a byte-oriented database does it,
# leaving accented letters untouched.
_ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Statuses of a match day on the season pages, mapped to the warehouse status.
DAY_STATUS_MAP = {
    "PLAYED": "completed",
    "LIVE": "ongoing",
    "TO BE PLAYED": "upcoming",
    "POSTPONED": "upcoming",
}

# Statuses of a match on the match-day pages (as text of the JSON number).
MATCH_STATUS_MAP = {"0": "upcoming", "1": "ongoing", "2": "completed"}

# Italian role letters used by both providers, mapped to goalkeeper/defender/midfielder/attacker.
ROLE_MAP = {"p": "G", "d": "D", "c": "M", "a": "A"}

STATUSES = ["completed", "ongoing", "upcoming"]
ROLES = ["G", "D", "M", "A"]

# Pattern of a match-day id such as S23M01.
MATCH_DAY_ID_PATTERN = r"\AS[0-9]{2}M[0-9]{2}\z"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_upper(c: Column | str) -> Column:
    """Upper-case a-z only; every other character is kept as it is."""
    return F.translate(col(c), _ASCII_LOWER, _ASCII_UPPER)


def two_digits(c: Column | str) -> Column:
    return F.lpad(col(c).cast("string"), 2, "0")


def season_id(year_start: Column | str) -> Column:
    """2023 -> S23."""
    return F.concat(F.lit("S"), two_digits(F.pmod(col(year_start), F.lit(100))))


def season_label(year_start: Column | str) -> Column:
    """2023 -> S23-24."""
    y = col(year_start)
    return F.concat(season_id(y), F.lit("-"), two_digits(F.pmod(y + 1, F.lit(100))))


def season_tag(year_start: Column | str) -> Column:
    """2024 -> 2024-25, the form used in the price-list addresses."""
    y = col(year_start)
    return F.concat(y.cast("string"), F.lit("-"), two_digits(F.pmod(y + 1, F.lit(100))))


def match_day_id(season: Column | str, number: Column | str) -> Column:
    """(S23, 1) -> S23M01."""
    return F.concat(col(season), F.lit("M"), two_digits(number))


def match_day_label(season_display: Column | str, number: Column | str) -> Column:
    """(S24-25, 2) -> S24-25 MD02."""
    return F.concat(col(season_display), F.lit(" MD"), two_digits(number))


def team_id_from_name(name: Column | str) -> Column:
    """First three characters of a team name, ASCII upper-cased."""
    return ascii_upper(F.substring(col(name), 1, 3))


def coach_key_part(x: Column | str) -> Column:
    """Blanks and apostrophes removed, right-padded with 0 or cut to 4, ASCII upper-cased."""
    stripped = F.translate(col(x), " '", "")
    return ascii_upper(F.substring(F.concat(stripped, F.lit("0000")), 1, 4))


def coach_id(name: Column | str, surname: Column | str) -> Column:
    """(Roberto, D'Aversa) -> ROBE-DAVE."""
    return F.concat(coach_key_part(name), F.lit("-"), coach_key_part(surname))


def collapse_whitespace(x: Column | str) -> Column:
    """Runs of any Unicode white space (no-break spaces too) become one blank; ends trimmed."""
    return F.trim(F.regexp_replace(col(x), r"(?U)\s+", " "))


def title_case(x: Column | str) -> Column:
    """Each run of letters starts upper case and continues lower case: D'AVERSA -> D'Aversa."""
    runs = F.regexp_extract_all(col(x), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.when(col(x).isNull(), F.lit(None).cast("string")).otherwise(
        F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")
    )


def map_lookup(mapping: dict[str, str], key: Column) -> Column:
    """Literal map lookup; NULL for an unknown key."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)


def role_code(x: Column | str) -> Column:
    """p d c a (any case) -> G D M A; NULL for anything else."""
    return map_lookup(ROLE_MAP, F.lower(col(x)))


def player_code_from_url(url: Column | str) -> Column:
    """Numeric last path part of a player link, or the one before a trailing YYYY-YY part."""
    return F.regexp_extract(col(url), r"/([0-9]+)(?:/[0-9]{4}-[0-9]{2}[^/]*)?$", 1).try_cast("long")


def is_one_json_value(body: Column | str) -> Column:
    """Whether a text is exactly one JSON value, with nothing after it.

    The text must be the only element of a list and the only value of an object: text after it can close one of them, not both.
    """
    element = F.json_array_length(F.concat(F.lit("["), col(body), F.lit("]"))) == 1
    return element & (F.json_object_keys(F.concat(F.lit('{"v":'), col(body), F.lit("}"))) == F.array(F.lit("v")))


def json_value(body: Column | str, schema: str) -> Column:
    """A JSON text's value; NULL unless the text is one whole value (``from_json`` stops at its end)."""
    return F.when(is_one_json_value(body), F.from_json(col(body), schema))


def decimal_number(x: Column | str) -> Column:
    """A text of digits, with or without a sign and a decimal point, to a double; NULL for all else, also for ``7d`` and ``NaN``."""
    text = F.trim(col(x))
    return F.when(text.rlike(r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"), text.try_cast("double"))


def decimal_comma(x: Column | str) -> Column:
    """Grade text with a decimal comma (6,5) to a double; NULL if not a number."""
    return decimal_number(F.translate(col(x), ",", "."))


def minutes_played(x: Column | str) -> Column:
    """94'12 -> 95: minutes before the apostrophe plus one; NULL if empty or above 120."""
    minutes = F.trim(F.substring_index(col(x), "'", 1)).try_cast("int") + 1
    return F.when(minutes <= 120, minutes)


def is_whole_non_negative(x: Column | str) -> Column:
    c = col(x)
    return (c >= 0) & (c == F.floor(c))


def round_mean_hundredths(sum_hundredths: Column, n: Column) -> Column:
    """Mean of values given as a sum of whole hundredths, rounded half away from zero to 0.01.

    Working on whole hundredths keeps the result independent of floating-point rounding:
    sign(s) * ((2|s| + n) div (2n)) / 100, with an exact integer division. NULL when n is 0.
    """
    a = F.abs(sum_hundredths) * 2 + n
    b = n * 2
    quotient = ((a - F.pmod(a, b)) / b).cast("long")
    return F.when(n > 0, F.signum(sum_hundredths).cast("long") * quotient / 100.0)


def hundredths(x: Column) -> Column:
    """A decimal value as a whole number of hundredths."""
    return F.round(x * 100).cast("long")
