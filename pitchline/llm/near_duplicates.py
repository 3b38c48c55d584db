"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A document is the set of its distinct word shingles. Its signature holds MinHash symbols in
chunks of four, 16 bits each. By the pigeonhole principle two signatures that differ in fewer
than ``2 * chunks`` symbols have a chunk in which at most one symbol differs, so every chunk is
indexed four times, each time with another symbol left out, and documents that share such a key
are candidates. Links are confirmed on the full shingle sets.

Groups of copies never unfold into all their pairs: equal sets are one class from the start, and
in every index bucket the members are first compared with the bucket's smallest one only, and those
that stay apart with one document of the bucket's largest group. What shares a bucket but is still
apart after that is compared by its rarest shingles: two sets above the
threshold must share one of them, so documents that only have a common passage do not meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.llm.components import connected_components
from pitchline.llm.tables import written
from pitchline.llm.word_hashes import hashed_words, mix, shingles

MISSED_AT_THRESHOLD = 2e-5
MOST_CHUNKS = 16
SKETCH = 1024
_FACTORS = mix(np.arange(1, SKETCH + 1, dtype=np.uint64)) | np.uint64(1)


def chunks_for(percent: int) -> int:
    """Chunks needed so that a pair exactly at the threshold shares no key once in 50,000 times."""
    s = percent / 100
    apart = 1 - (s**4 + 4 * s**3 * (1 - s))
    return min(MOST_CHUNKS, math.ceil(math.log(MISSED_AT_THRESHOLD) / math.log(apart))) if apart else 1


def near_duplicates(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """Group documents whose shingle sets have at least ``percent`` % in common (of their union).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, whatever their names. Returns
    one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id that links
    lead to) and ``kept`` (true for that document alone). Null and blank texts have no shingles and stay
    on their own; a text shorter than ``words`` is one shingle. Rows that repeat a doc_id count as one
    document; a null doc_id is never the name of a group unless the group has no other.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    chunks = chunks_for(percent)
    signed = written(docs.mapInArrow(_signer(chunks, words), _SIGNED))
    equal = ["n_shingles", "set_sum", "set_xor"]
    classes = written(
        signed.filter("n_shingles > 0")
        .groupBy(*equal)
        .agg(F.min("doc_id").alias("first_id"), F.first("chunks").alias("chunks"))
    )
    members = written(_shared_keys(classes.filter("first_id is not null"), chunks))
    signs = classes.select(F.col("first_id").alias("doc"), F.col("n_shingles").alias("n"), "chunks")

    pairs = written(_near_smallest(members, signs, chunks, percent))
    near = _similar(pairs, _sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), words), percent)
    groups = written(connected_components(near))
    pairs = written(_near_smallest(_strays(members, groups), signs, chunks, percent))
    near = _similar(pairs, _sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), words), percent)
    groups = written(connected_components(_joined(groups, near)))
    apart = written(_apart(_grouped(members, groups), ["slot", "key"]).select("doc", "part").distinct())
    sets = _sets(docs, apart.select(F.col("doc").alias("doc_id")), words)
    across = _similar(_sharing_rare(apart.join(sets, "doc"), percent), sets, percent)
    groups = connected_components(_joined(groups, across))

    named = classes.join(groups, classes.first_id == groups.node, "left").select(
        *equal, F.coalesce("component_id", "first_id").alias("component_id")
    )
    out = signed.select("doc_id", *equal).join(named, equal, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


_SIGNED = "doc_id long, n_shingles long, set_sum long, set_xor long, chunks array<long>"


def _signer(chunks: int, words: int):
    """Turns documents into set sizes, fingerprints of the sets and signatures."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, bounds in hashed_words(batch.column(1)):
                runs, ends = shingles(hashes, bounds, words)
                rows = len(bounds) - 1
                sets = [np.unique(runs[a:b]) for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, rows),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                        pa.array(np.array([np.bitwise_xor.reduce(mix(s)) for s in sets], np.uint64).view(np.int64)),
                        _packed(_symbols(runs, ends, 4 * chunks, 16), 16),
                    ],
                    names=["doc_id", "n_shingles", "set_sum", "set_xor", "chunks"],
                )

    return sign


def _symbols(runs: np.ndarray, ends: np.ndarray, count: int, bits: int) -> np.ndarray:
    """The first ``count`` MinHash symbols of each row."""
    full = np.flatnonzero(np.diff(ends))
    least = np.zeros((len(ends) - 1, count), np.uint64)
    if len(full):
        for k, factor in enumerate(_FACTORS[:count]):
            least[full, k] = np.minimum.reduceat(runs * factor, ends[:-1][full])
    return mix(least) >> np.uint64(64 - bits)


def _packed(symbols: np.ndarray, bits: int) -> pa.Array:
    """Lists of longs that hold each row's symbols side by side."""
    lanes = 64 // bits
    shifts = np.arange(lanes, dtype=np.uint64) * np.uint64(bits)
    longs = np.bitwise_or.reduce(symbols.reshape(len(symbols), -1, lanes) << shifts, axis=2)
    ends = np.arange(0, longs.size + 1, longs.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(longs.ravel().view(np.int64)))


def _near(column: str, longs: int, bits: int, percent: int) -> Column:
    """Whether two signatures are so near that their sets may be similar enough.

    Their distance, in symbols, may exceed its mean at the threshold by five standard deviations.
    """
    distance = F.lit(0)
    for i in range(longs):
        apart = F.col(f"x.{column}")[i].bitwiseXOR(F.col(f"y.{column}")[i])
        for step in (1, 2, 4, 8)[: bits.bit_length() - 1]:
            apart = apart.bitwiseOR(F.shiftrightunsigned(apart, step))
        distance += F.bit_count(apart.bitwiseAND(F.lit(sum(1 << bits * k for k in range(64 // bits)))) if bits > 1 else apart)
    symbols, differ = longs * 64 // bits, (1 - percent / 100) * (1 - 2.0**-bits)
    return distance <= symbols * differ + 5 * math.sqrt(symbols * differ * (1 - differ))


def _shared_keys(classes: DataFrame, chunks: int) -> DataFrame:
    """Index rows (``slot``, ``key``, ``doc``, and the key's smallest document ``head``) of keys with company."""
    keys = []
    for c in range(chunks):
        for lane in range(4):
            rest = ~(0xFFFF << 16 * lane) if lane < 3 else (1 << 48) - 1
            keys.append(F.struct(F.lit(4 * c + lane).alias("slot"), F.col("chunks")[c].bitwiseAND(F.lit(rest)).alias("key")))
    index = classes.select(F.col("first_id").alias("doc"), F.explode(F.array(*keys)).alias("k")).select("k.*", "doc")
    heads = index.groupBy("slot", "key").agg(F.min("doc").alias("head"), F.max("doc").alias("last")).filter("head < last")
    return index.join(heads.drop("last"), ["slot", "key"])


def _near_smallest(members: DataFrame, signs: DataFrame, chunks: int, percent: int) -> DataFrame:
    """Pairs of a bucket's member and its smallest one whose sizes and signatures allow a link."""
    return (
        members.filter("doc <> head")
        .select(F.col("doc").alias("a"), F.col("head").alias("b"))
        .distinct()
        .join(signs.alias("x"), F.col("a") == F.col("x.doc"))
        .join(signs.alias("y"), F.col("b") == F.col("y.doc"))
        .filter((100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n")) & _near("chunks", chunks, 16, percent))
        .select("a", "b")
    )


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Earlier groups, as links to their smallest document, and new links."""
    return groups.select(F.col("node").alias("a"), F.col("component_id").alias("b")).union(links)


def _grouped(members: DataFrame, groups: DataFrame) -> DataFrame:
    return members.join(groups, F.col("doc") == F.col("node"), "left").select(
        "slot", "key", "doc", F.coalesce("component_id", "doc").alias("part")
    )


def _apart(rows: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose key joins documents of several groups, with the key's most frequent group as ``main``."""
    several = (
        rows.groupBy(*key, "part")
        .agg(F.count("*").alias("rows"))
        .groupBy(*key)
        .agg(F.max_by("part", F.struct("rows", "part")).alias("main"), F.count("*").alias("parts"))
        .filter("parts > 1")
    )
    return rows.join(several.drop("parts"), key)


def _strays(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Documents outside the main group of their bucket, with one of that group as ``head``.

    Every slot prefers other documents, so a stray meets several of a large group instead of all.
    """
    rows = written(_apart(_grouped(members, groups), ["slot", "key"]))
    heads = rows.filter("part = main").groupBy("slot", "key").agg(F.max_by("doc", F.xxhash64("doc", "slot")).alias("head"))
    return rows.filter("part <> main").join(heads, ["slot", "key"])


def _sharing_rare(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of different groups that share one of the shingles by which similar sets must meet.

    With all shingles ordered from rare to frequent, sets above the threshold share one of the first
    ``n - percent % of n + 1`` of each. Shingles of one document alone only take up places there, and
    bound what the document can share with any other. The first shingle that two sets share also bounds what they
    have in common, since nothing before it counts. Sketches of ``SKETCH`` one-bit MinHash symbols keep pairs
    apart that share much less than asked for.
    """
    n = F.size("items")
    items = sets.select("doc", "part", n.alias("n"), F.explode("items").alias("item"))
    often = items.groupBy("item").agg(F.count("*").alias("docs")).filter("docs > 1")
    first = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - (F.col("n") - F.size("shared"))
    rare = written(
        items.join(often, "item")
        .groupBy("doc", "part", "n")
        .agg(F.array_sort(F.collect_list(F.struct("docs", "item"))).alias("shared"))
        .filter(first > 0)
        .select("doc", "part", "n", F.size("shared").alias("s"), F.posexplode(F.slice("shared", F.lit(1), first.cast("int"))["item"]).alias("place", "item"))
    )
    rows = written(_apart(rare, ["item"]).join(sets.select("doc", "sketch"), "doc"))
    x, y = rows.filter("part <> main").alias("x"), rows.alias("y")
    once = (F.col("y.part") == F.col("y.main")) | (F.col("x.doc") < F.col("y.doc"))
    most = F.least(F.col("x.s") - F.col("x.place"), F.col("y.s") - F.col("y.place"))
    enough = 100 * most >= percent * (F.col("x.n") + F.col("y.n") - most)
    met = (F.col("x.item") == F.col("y.item")) & (F.col("x.part") != F.col("y.part")) & once & enough & _near("sketch", SKETCH // 64, 1, percent)
    return written(x.join(y, met).select(F.col("x.doc").alias("a"), F.col("y.doc").alias("b")).distinct())


def _sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """The full shingle sets (``doc``, ``items``) and sketches of some documents."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, bounds in hashed_words(batch.column(1)):
                runs, ends = shingles(hashes, bounds, words)
                found = [np.unique(runs[a:b]).view(np.int64) for a, b in zip(ends[:-1], ends[1:])]
                sketch = _packed(_symbols(runs, ends, SKETCH, 1), 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(found)), pa.array(found, pa.list_(pa.int64())), sketch], names=["doc", "items", "sketch"]
                )

    return written(docs.join(ids.distinct(), "doc_id", "left_semi").mapInArrow(sets, "doc long, items array<long>, sketch array<long>"))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets have enough in common."""
    both = F.size(F.array_intersect("x.items", "y.items"))
    union = F.size("x.items") + F.size("y.items") - both
    return written(
        pairs.join(sets.alias("x"), F.col("a") == F.col("x.doc"))
        .join(sets.alias("y"), F.col("b") == F.col("y.doc"))
        .filter(100 * both >= percent * union)
        .select("a", "b")
    )
