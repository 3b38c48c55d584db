"""Find benchmark passages in training documents, also with some words exchanged.

Spaced seeds hash a window of words at fixed positions only, so a changed word at an ignored position
does no harm, and several masks ignore different ones. Hits shared by a document and a benchmark item
fix how the two lie against each other; the words around are then compared one by one.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.llm.tables import saved
from pitchline.llm.word_hashes import hashed_words, mix

# Positions of twelve words in a row that count (1) or are ignored (0).
MASKS = ("111010110011", "110110101101", "101101110110", "110011011011")
# These masks meet any two exchanged words of items from 17 words on. The first twelve words of shorter items also go through masks that count
# two of four groups of positions each: two exchanged words lie in two groups at most, and one mask ignores both.
HALF_MASKS = tuple("".join("01"[k % 4 in counted] for k in range(12)) for counted in itertools.combinations(range(4), 2))
BRIEF = range(12, 17)
MOST_FILTER_BITS = 1 << 27


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, min_score: int = 10, mismatch: int = 2) -> DataFrame:
    """List the stretches that documents share with benchmark items.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other columns are ignored. Case and
    ASCII punctuation don't count. Along every alignment that a seed hit proposes, the best stretch scores 1 for an
    equal word and minus ``mismatch`` for another; ``min_score`` makes it a passage, or less for a short item, so that
    any two of its words may be exchanged. Items of fewer than twelve words must stand there whole and unchanged. Returns one row per document
    and item, of its best alignment: ``doc_id``, ``item_id``, ``score``, ``item_words``. Null and empty texts
    match nothing; rows without id are left out. Documents without a passage have no row.

    A bit filter made of the benchmark's hashes keeps nearly all seeds of clean documents out of the join. It has at
    most 16 MB whatever the benchmark's size; a larger benchmark lets more seeds through, with equal results.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower(F.col("text").cast("string")).alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.lower(F.col("text").cast("string")).alias("text"))
    item_texts = items.mapInArrow(_words, "item_id long, ours array<long>")
    width = len(MASKS[0])
    short = [n for (n,) in item_texts.select(F.size("ours").alias("n")).filter(F.col("n").between(1, BRIEF[-1])).distinct().collect()]
    seeds = saved(items.filter("item_id is not null").mapInArrow(_seeds(None, short), "item_id long, place int, seed long"))
    bits = 1 << min(MOST_FILTER_BITS.bit_length() - 1, max(16, math.ceil(math.log2(1 + 64 * seeds.count()))))
    slots = seeds.select(F.pmod("seed", F.lit(bits)).alias("slot"))
    rows = slots.groupBy(F.shiftright("slot", 6)).agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))"))
    known = np.zeros(bits // 64, np.int64)
    for at, value in rows.toLocalIterator():
        known[at] = value
    found = docs.filter("doc_id is not null").mapInArrow(
        _seeds(docs.sparkSession.sparkContext.broadcast(known), short), "doc_id long, at int, seed long"
    )
    laid = saved(found.join(seeds, "seed").select("doc_id", "item_id", (F.col("at") - F.col("place")).alias("shift")).distinct())
    texts = docs.join(laid.select("doc_id").distinct(), "doc_id", "left_semi").mapInArrow(_words, "doc_id long, theirs array<long>")
    start, back = F.greatest("shift", F.lit(0)), F.greatest(-F.col("shift"), F.lit(0))
    theirs = F.slice("theirs", start + 1, F.size("ours"))
    ours = F.slice("ours", back + 1, F.greatest(F.size("theirs") - start, F.lit(0)))
    length = F.least(F.size("a"), F.size("b"))
    points = F.zip_with(F.slice("a", F.lit(1), length), F.slice("b", F.lit(1), length), lambda x, y: F.when(x == y, 1).otherwise(-mismatch))
    best = F.aggregate(
        points,
        F.struct(F.lit(0).alias("now"), F.lit(0).alias("best")),
        lambda s, p: F.struct(F.greatest(s["now"] + p, F.lit(0)).alias("now"), F.greatest(s["best"], s["now"] + p).alias("best")),
        lambda s: s["best"],
    )
    size = F.col("item_words")
    asked = F.when(size < width, size).otherwise(F.least(F.lit(min_score), F.greatest(size - 2 * (1 + mismatch), F.ceil(size / 2))))
    return (
        laid.join(item_texts, "item_id")
        .join(texts, "doc_id")
        .select("doc_id", "item_id", F.size("ours").alias("item_words"), theirs.alias("a"), ours.alias("b"))
        .select("doc_id", "item_id", "item_words", best.alias("score"))
        .filter(F.col("score") >= asked)
        .groupBy("doc_id", "item_id")
        .agg(F.max("score").alias("score"), F.max("item_words").alias("item_words"))
    )


def _seeds(known, short):
    """Yields (id, place of the window, seed); with a filter, only seeds that it may hold.

    ``short`` has the lengths of all short items. One shorter than a mask is one seed of all its words.
    """
    width = len(MASKS[0])
    masks = MASKS + HALF_MASKS if set(short) & set(BRIEF) else MASKS
    # Number, words, positions that count, and the lengths of the items that have it as one seed (else all have one for each window).
    shapes = [(m, width, [k for k in range(width) if mask[k] == "1"], None if m < len(MASKS) else BRIEF) for m, mask in enumerate(masks)]
    shapes += [(len(MASKS + HALF_MASKS) + n, n, range(n), [n]) for n in short if n < width]
    factors = mix(np.arange(1, width * (len(MASKS + HALF_MASKS) + width) + 1, dtype=np.uint64)) | np.uint64(1)

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["item_id", "place", "seed"] if known is None else ["doc_id", "at", "seed"]
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, words, bounds in hashed_words(batch.column(1), punctuation=False):
                row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                for m, span, counted, lengths in shapes:
                    windows = np.flatnonzero(row[: len(row) - span + 1] == row[span - 1 :]) if len(row) >= span else np.empty(0, int)
                    if known is None and lengths:
                        windows = windows[(windows == bounds[row[windows]]) & np.isin(np.diff(bounds)[row[windows]], lengths)]
                    seed = np.full(len(windows), m, np.uint64)
                    for k in counted:
                        seed += words[windows + k] * factors[m * width + k]
                    seed = mix(seed).view(np.int64)
                    at = windows
                    if known is not None:
                        slot = seed & (len(known.value) * 64 - 1)
                        hit = (known.value[slot >> 6] >> (slot & 63)) & 1 == 1
                        at, seed = at[hit], seed[hit]
                    place = (at - bounds[row[at]]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([pa.array(ids[first + row[at]], pa.int64()), pa.array(place), pa.array(seed)], names=names)

    return seeds


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every text as the list of its words' hashes."""
    for batch in batches:
        name = "doc_id" if batch.schema.names[0] == "doc_id" else "item_id"
        for first, words, bounds in hashed_words(batch.column(1), punctuation=False):
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(words.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(lists)), lists], names=[name, "theirs" if name == "doc_id" else "ours"])
