"""Upserts, batch loading, validation and the store's write rules."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pitchline.functions.columns import json_value
from pitchline.operators import quality, staging
from pitchline.operators.reports import coach_tenures, team_moves
from pitchline.operators.upsert import last_wins, upsert
from pitchline.plans import queries
from pitchline.sources.store import Store


def test_upsert_inserts_and_overwrites(spark):
    stored = spark.createDataFrame([(1, "old"), (2, "old")], "k long, v string")
    batch = spark.createDataFrame([(2, "new"), (3, "new")], "k long, v string")
    assert sorted(tuple(r) for r in upsert(stored, batch, ["k"]).collect()) == [(1, "old"), (2, "new"), (3, "new")]


def test_last_wins_is_idempotent_and_order_free(spark):
    rng = random.Random(3)
    rows = [(rng.randint(1, 5), seq, pos, rng.choice(["a", "b", None])) for seq in range(4) for pos in range(6)]
    rows += rows[:5]  # repeated identical rows count once
    df = spark.createDataFrame(rows, "k long, ingest_seq long, row_pos long, v string")
    once = sorted(tuple(r) for r in last_wins(df, ["k"], ["ingest_seq", "row_pos"]).collect())
    shuffled = spark.createDataFrame(list(reversed(rows)), df.schema).repartition(7)
    again = last_wins(last_wins(shuffled, ["k"], ["ingest_seq", "row_pos"]).unionByName(shuffled),
                      ["k"], ["ingest_seq", "row_pos"])
    assert sorted(tuple(r) for r in again.collect()) == once
    best = {}
    for k, seq, pos, v in rows:
        if k not in best or (seq, pos) > best[k][:2]:
            best[k] = (seq, pos, v)
    assert once == sorted((k, *best[k]) for k in best)


def test_batch_with_other_columns_is_rejected(spark):
    batch = spark.createDataFrame([(1, 2)], "a long, b long")
    with pytest.raises(staging.BatchColumnsError):
        staging.check_batch_columns(batch, ["a", "c"])


MATCH_SCHEMA = (
    "ingest_seq long, row_pos long, match_day_id string, match_code_serie_a_api long, home_team_id string, "
    "home_team_name string, home_goals int, home_penalty_goals int, home_schema string, "
    "home_coach_code_serie_a_api long, home_coach_name string, home_coach_surname string, away_team_id string, "
    "away_team_name string, away_goals int, away_penalty_goals int, away_schema string, "
    "away_coach_code_serie_a_api long, away_coach_name string, away_coach_surname string, status string, "
    "date date, time string, time_zone string, duration_minutes int")


def _match(seq, pos, **over):
    import datetime as dt
    row = dict(ingest_seq=seq, row_pos=pos, match_day_id="S23M01", match_code_serie_a_api=1, home_team_id="AAA",
               home_team_name="Alfa", home_goals=1, home_penalty_goals=0, home_schema="4-3-3",
               home_coach_code_serie_a_api=1, home_coach_name=None, home_coach_surname="Rossi", away_team_id="BBB",
               away_team_name="Beta", away_goals=0, away_penalty_goals=0, away_schema="4-4-2",
               away_coach_code_serie_a_api=2, away_coach_name="Luca", away_coach_surname="Verdi",
               status="completed", date=dt.date(2023, 8, 19), time="20:45:00", time_zone="UTC+2",
               duration_minutes=None)
    row.update(over)
    return tuple(row.values())


def test_match_rules_and_reasons(spark):
    # Made-up match rows, all but the first deliberately broken.
    rows = spark.createDataFrame([
        _match(1, 1),
        _match(1, 2, home_goals=-1, time="24:00:00"),
        _match(2, 1, status="suspended", duration_minutes=121, away_team_id="BB"),
        _match(2, 2, match_day_id="S23M1", time_zone="UTC+1", date=None),
    ], MATCH_SCHEMA)
    got = {(r.ingest_seq, r.row_pos): (r.valid, list(r.reasons)) for r in quality.validate_rows(rows).collect()}
    assert got == {
        (1, 1): (True, []),
        (1, 2): (False, ["goals_negative", "time_format"]),
        (2, 1): (False, ["duration_range", "status_unknown", "team_id_format"]),
        (2, 2): (False, ["day_id_format", "missing", "time_zone"]),
    }
    rejected = quality.save_rejected_batch(rows)
    assert sorted((r.ingest_seq, r.row_pos, r.reasons) for r in rejected.collect()) == [
        (1, 1, ""), (1, 2, "goals_negative;time_format"),
        (2, 1, "duration_range;status_unknown;team_id_format"), (2, 2, "day_id_format;missing;time_zone")]
    staged, quarantined = staging.load_match_batches(rows)
    assert staged.count() == 1 and quarantined.count() == 3


def test_store_merges_into_the_table_it_reads(spark, tmp_path):
    store = Store(spark, str(tmp_path / "wh"))
    first = store.write(spark.range(3), "t")
    for run in (1, 2):
        again = Store(spark, store.root)
        again.write(again.read("t").withColumn("id", F.col("id") + 10), "t")
        assert sorted(r.id for r in store.read("t").collect()) == [10 * run, 10 * run + 1, 10 * run + 2]
    assert first.count() == 3


def test_store_ignores_a_version_left_unfinished(spark, tmp_path):
    store = Store(spark, str(tmp_path / "wh"))
    store.write(spark.range(2), "t")
    (tmp_path / "wh" / "t" / "v000002").mkdir()
    assert store.read("t").count() == 2
    assert store.write(spark.range(5), "t").count() == store.read("t").count() == 5


def test_players_listed_under_two_teams_do_not_move(spark):
    """Made-up lists: 1 is listed twice by mistake, 2 really moves, 3 stays."""
    rows = [(1, 1, "AAA"), (2, 1, "AAA"), (2, 1, "BBB"), (3, 1, "AAA"), (1, 2, "AAA"), (2, 2, "CCC"), (1, 3, "AAA"), (3, 3, "AAA")]
    listings = spark.createDataFrame([("S24", code, load, "N", team) for load, code, team in rows],
                                     "season_id string, code_fpi long, load_ts int, name string, team_id string")
    assert [(r.code_fpi, r.from_team_id, r.to_team_id, r.last_seen_before, r.first_seen_after)
            for r in team_moves(listings).collect()] == [(2, "AAA", "CCC", 1, 2)]


def test_a_match_under_an_unknown_coach_ends_a_tenure(spark):
    """Made-up season of one team: coach X, X, unknown, X."""
    days = spark.createDataFrame([(f"S24M0{n}", "S24", n) for n in range(1, 5)], "match_day_id string, season_id string, number int")
    matches = spark.createDataFrame([(f"S24M0{n}", "AAA", f"B{n}B", None if n == 3 else "X", f"Y{n}") for n in range(1, 5)],
                                    "match_day_id string, home_team_id string, away_team_id string, home_coach_id string, away_coach_id string")
    runs = coach_tenures(matches, days).filter("team_id = 'AAA'").collect()
    assert sorted((r.first_match_day_id, r.last_match_day_id, r.matches) for r in runs) == [("S24M01", "S24M02", 2), ("S24M04", "S24M04", 1)]


def test_json_with_trailing_text_is_no_value(spark):
    rows = spark.createDataFrame([('{"a": "1"}',), ('{"a": "1"}<html>',), ('{"a": ',), (None,)], "body string")
    assert [r[0] for r in rows.select(json_value("body", "a string")["a"]).collect()] == ["1", None, None, None]


def test_csv_report_round_trip_with_quotes_and_nulls(spark, tmp_path):
    store = Store(spark, str(tmp_path / "wh"))
    df = spark.createDataFrame([("a,b", 1.5, None), ('say "hi"', None, 3), ("", 2.0, 4)], "s string, d double, i int")
    back = store.write_csv(df, "r.csv")
    assert [tuple(r) for r in back.collect()] == [("a,b", 1.5, None), ('say "hi"', None, 3), ("", 2.0, 4)]
    text = (tmp_path / "wh" / "r.csv").read_text()
    assert text.splitlines()[0] == "s,d,i"
    assert text.splitlines()[1] == '"a,b",1.5,'
