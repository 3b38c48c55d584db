"""Extractors and ingest jobs on made-up landed pages."""

from __future__ import annotations

import datetime as dt
import json
from pitchline.sources import extract
from tests import pages

TS = dt.datetime(2024, 1, 1, 12, 0)


def _home(page_id=1, seq=1, options=(("157617", "2023-24"),)):
    return {"page_id": page_id, "feed": "home", "load_ts": TS, "ingest_seq": seq,
            "body": pages.home_page(list(options))}


def test_seasons_and_match_days(spark):
    landed = pages.landed(spark, [
        _home(),
        {"page_id": 2, "feed": "season", "season_code": 157617, "load_ts": TS, "ingest_seq": 1,
         "body": pages.season_json([(157707, "1", "PLAYED"), (157713, "21", "TO BE PLAYED")])},
    ])
    assert [tuple(r) for r in extract.extract_seasons(landed).collect()] == [(1, 1, 2023, 157617)]
    days = [tuple(r)[2:] for r in extract.extract_match_days(landed).orderBy("position").collect()]
    assert days == [(157617, 2023, 157707, 1, "completed"), (157617, 2023, 157713, 21, "upcoming")]


def test_match_cleaning_fixes_and_invalid_status(spark):
    good = {"success": True, "data": [pages.match_entry(7), pages.match_entry(8, minutes_played="")]}
    bad = {"success": True, "data": [pages.match_entry(9, status=7)]}
    landed = pages.landed(spark, [
        {"page_id": 1, "feed": "match_day", "match_day_id": "S22M01", "load_ts": TS, "ingest_seq": 1,
         "body": json.dumps(good)},
        {"page_id": 2, "feed": "match_day", "match_day_id": "S22M02", "load_ts": TS, "ingest_seq": 2,
         "body": json.dumps(bad)},
    ])
    fixes = spark.createDataFrame([(8, "away_coach_name", "MARIO"), (8, "minutes_played", "119'10")],
                                  "match_id bigint, field string, value string")
    rows = {r.match_code_serie_a_api: r for r in extract.extract_matches(landed, fixes).collect()}
    assert set(rows) == {7, 8}
    m = rows[7]
    assert (m.home_coach_name, m.home_coach_surname, m.home_team_name, m.home_schema) == (
        "Gian Piero", "D'Aversa", "Alfa Team", "3-4-1-2")
    assert (m.duration_minutes, m.date, m.time, m.status) == (99, dt.date(2022, 8, 13), "18:30:00", "completed")
    assert (rows[8].away_coach_name, rows[8].duration_minutes) == ("Mario", 120)
    overrides = {(r.match_id, r.field): r.value for r in extract.apply_overrides(landed, fixes).collect()}
    assert overrides[(8, "away_coach_name")] == "MARIO" and overrides[(7, "away_coach_name")] == "LUCA"
    assert overrides[(9, "minutes_played")] == "98'53"


def test_minutes_rule(spark):
    from pitchline.functions.columns import minutes_played
    df = spark.createDataFrame([("",), ("119'10",), ("120'00",), (None,)], "m string")
    assert [r[0] for r in df.select(minutes_played("m")).collect()] == [None, 120, None, None]


def test_price_page_and_player_code(spark):
    rows = [pages.price_row("a", "https://example.test/x/martinez-l/2764/2023-24", " Martinez  L. ", " INT ", "41", "41"),
            pages.price_row("D", "https://example.test/x/other/2765", "Other", "INT", "5", "6")]
    landed = pages.landed(spark, [
        {"page_id": 1, "feed": "prices", "season_id": "S23", "load_ts": TS, "ingest_seq": 1,
         "body": pages.price_page(rows)},
        {"page_id": 2, "feed": "prices", "season_id": "S23", "load_ts": TS, "ingest_seq": 1,
         "body": pages.price_page([])},
    ])
    got = [tuple(r)[2:] for r in extract.extract_player_prices(landed).orderBy("position").collect()]
    assert got == [("S23", "INT", "Martinez L.", 2764, "A", 41, 41.0), ("S23", "INT", "Other", 2765, "D", 5, 6.0)]
    errors = {r.page_id: r.error for r in extract.page_errors(extract.price_pages(landed)).collect()}
    assert errors == {1: None, 2: "no player rows"}


def test_roster_pages(spark):
    body = json.dumps({"players": [{"id": 5, "name": "Rossi", "team": "inter", "role": "P", "value": 3},
                                   {"id": 6, "name": "Bianchi", "team": "Milan", "role": "a", "value": 9}]})
    landed = pages.landed(spark, [
        {"page_id": 1, "feed": "roster", "season_id": "S24", "load_ts": TS, "ingest_seq": 1, "body": body},
        {"page_id": 2, "feed": "roster", "season_id": "S24", "load_ts": TS, "ingest_seq": 1,
         "body": json.dumps({"players": [{"id": 7, "name": "X", "team": "Milan", "role": "z", "value": 1}]})},
    ])
    got = [tuple(r)[4:] for r in extract.extract_roster_values(landed).orderBy("position").collect()]
    assert got == [("INT", 5, "Rossi", "G", 3), ("MIL", 6, "Bianchi", "A", 9)]


def test_a_bad_value_makes_a_grades_page_invalid(spark):
    # Made-up pages: each has one good player and one with a single fault.
    six = [("6", "6")] * 3
    good = pages.grade_row("d", 1, "Good", six)
    faults = {
        2: pages.grade_row("x", 2, "Role", six),
        3: pages.grade_row("d", None, "Code", [("55", "55")] * 3),
        4: pages.grade_row("d", 2, "Grade", [("six", "6"), ("6", "6"), ("6", "6")]),
        5: pages.grade_row("d", 2, "Counter", [("55", "55")] * 3, {"Assist": "two"}),
        6: pages.grade_row("d", 2, "Range", [("11", "6"), ("6", "6"), ("6", "6")]),
        7: pages.grade_row("d", 2, "Negative", six, {"Assist": -1}),
    }
    bodies = {1: [good, pages.grade_row("all", None, "Coach", six)], 8: [pages.grade_row("d", 2, "Void", [("55", "55")] * 3)]}
    bodies |= {n: [good, row] for n, row in faults.items()}
    landed = pages.landed(spark, [
        {"page_id": n, "feed": "grades", "match_day_id": "S23M01", "load_ts": TS, "ingest_seq": n,
         "body": pages.grades_page([("Alfa", rows)])} for n, rows in bodies.items()])
    found = extract.staged_grade_pages(landed).join(landed.select("page_id", "body"), "page_id").filter("error is not null")
    reasons = {r.page_id: r.reason for r in found.select("page_id", extract.invalid_reason().alias("reason")).collect()}
    assert reasons == dict.fromkeys(faults, "bad_value") | {8: "empty"}


def test_pages_are_read_where_the_scan_put_them(spark):
    landed = pages.landed(spark, [_home()]).coalesce(1)
    assert "RoundRobin" not in extract.home_pages(landed)._jdf.queryExecution().toString()
