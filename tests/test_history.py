"""Versions of the staged grades against loads of the batches up to each one."""

from __future__ import annotations

from pitchline.operators.history import as_known_after, versions
from pitchline.operators.upsert import last_wins
from pitchline.plans import queries
from pitchline.sources.store import Store
from tests.compare import normalized


def test_every_state_equals_a_load_up_to_its_batch(spark):
    # Made up: key b keeps its value in batch 3, key a gets an earlier value back in batch 5, and batch 2 has two rows for it.
    rows = [(1, 0, "a", 1), (2, 0, "a", 7), (2, 1, "a", 2), (5, 0, "a", 1), (1, 1, "b", None), (3, 0, "b", None), (4, 0, "b", 3)]
    loaded = spark.createDataFrame([*rows, rows[0]], "ingest_seq long, row_pos int, key string, value int")
    found = versions(loaded, ["key"])
    assert sorted(map(tuple, found.collect())) == [("a", 1, 2, 1), ("a", 2, 5, 2), ("a", 5, None, 1), ("b", 1, 4, None), ("b", 4, None, 3)]
    for batch in range(7):
        expected = last_wins(loaded.filter(f"ingest_seq <= {batch}"), ["key"], ["ingest_seq", "row_pos"]).select("key", "value")
        assert normalized(as_known_after(found, batch).collect()) == normalized(expected.collect())


def test_versions_are_written_and_end_in_the_merged_table(spark, odd_dir, tmp_path):
    store = Store(spark, str(tmp_path / "wh"))
    queries.grade_versions(spark, odd_dir, store)
    current = store.read("st_fpi_player_match_versions").filter("known_until is null").drop("known_from", "known_until")
    merged = queries.upsert_last_wins(spark, odd_dir, store).select(*current.columns)
    assert normalized(current.collect()) == normalized(merged.collect())
