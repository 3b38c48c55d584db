"""Removal of repeated strings against a set of all strings seen so far."""

from __future__ import annotations

import gc
import random

import pyarrow as pa
import pytest

from pitchline.llm.repeated_spans import _contexts, _cut, repeated_spans


def by_hand(texts, length):
    """What is left of each text, and the runs cut from it."""
    seen, out = set(), {}
    for doc_id, text in sorted(texts.items(), key=lambda t: (t[0] is not None, t[0] or 0)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            string = data[k : k + length]
            if string in seen:
                gone[k : k + length] = b"\1" * length
            seen.add(string)
        edges = [k for k in range(len(data) + 1) if (k > 0 and gone[k - 1]) != (k < len(data) and gone[k])]
        out[doc_id] = (len(data), list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(data, gone) if not g))
    return out


@pytest.mark.parametrize(("length", "most"), [(100, 10_000), (100, 3), (9, 2)])
def test_equals_a_set_of_strings(spark, length, most):
    r = random.Random(6)
    words = [r.choice("äbcdefgh") * r.randint(1, 3) + r.choice("klmnop") for _ in range(300)]
    prose = lambda n: " ".join(r.choices(words, k=n))
    shared = [prose(60), prose(30), "period " * 40]
    texts = {None: prose(80), 0: None, 1: "", 2: "short", 3: " " * 3000, 4: "x" + " " * 500, 5: prose(90_000)}
    texts |= {i: f"{prose(r.randint(0, 20))}{r.choice(shared)[r.randint(0, 30):]}{prose(r.randint(0, 20))}" for i in range(10, 60)}
    texts |= {60: texts[20], 61: texts[20], 62: texts[5][1000:4000]}
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()], "doc_id long, text string, at int, bucket string").repartition(5)
    found = {row.doc_id: (row.n_bytes, [tuple(s) for s in row.spans], bytes(row.kept)) for row in repeated_spans(docs, length, most).collect()}
    assert found == by_hand(texts, length)


def test_rows_that_share_an_id(spark):
    text = "".join(random.Random(7).choices("abcdefgh", k=150))
    rows = [(1, text), (1, text), (1, "other " + text), (2, text)]
    found = repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, bytes(r.kept).decode()) for r in found) == sorted([(1, text), (1, text), (1, "other "), (2, "")])
    assert repeated_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize(("step", "fields"), [(_cut, {"from": pa.int32(), "to": pa.int32()}), (
    _contexts(100), {"bucket": pa.int64(), "part": pa.int32(), "shared": pa.bool_(), "at": pa.int64(), "count": pa.int32()})])
def test_steps_let_go_of_the_texts_they_have_read(step, fields):
    found = [] if step is _cut else [{"bucket": 1, "part": 0, "shared": False, "at": 0, "count": 5}]
    listed = pa.array([found] * 50, pa.list_(pa.struct(list(fields.items()))))
    batch = pa.RecordBatch.from_arrays([pa.array(range(50)), pa.array(["made-up text " * 100] * 50), listed], names=["doc_id", "text", "own"])

    def views() -> int:
        gc.collect()
        return sum(isinstance(o, memoryview) for o in gc.get_objects())

    before = views()
    assert [out.num_rows for out in step(iter([batch]))] == [50]
    assert views() == before
