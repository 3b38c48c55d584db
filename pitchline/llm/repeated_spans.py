"""Remove strings that the corpus has already had, byte by byte.

Every string of ``length`` bytes belongs to a bucket, and buckets are refined like those of a suffix array: the
identifier of a string of ``2 n`` bytes is made from those of the ``n`` bytes at its start and at the later offset ``n``, and what
one step has found serves the next. Strings that follow each other around the same least gram stand in one bucket and
move as one piece. Pieces alone in their bucket are dropped at once, pieces equal as a whole are settled by the first of
them, and only the rest, around the ends of repeated passages, is refined down to single strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchline.llm.tables import written
from pitchline.llm.word_hashes import byte_chunks

SLICE = 1 << 17
_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_BYTES = np.random.default_rng(11).integers(1, 2**63, 256).astype(np.uint64)


def repeated_spans(docs: DataFrame, length: int = 100, most: int = 10_000) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes which also starts earlier.

    ``docs`` needs ``doc_id`` and ``text`` (null: empty); other columns are ignored. Texts are UTF-8 bytes, and strings never cross them. Earlier
    means in a smaller ``doc_id`` (null is the smallest) or further left in the same document; overlapping strings count, and
    all are judged on the texts as they came. Returns for each row ``doc_id``, ``n_bytes``, ``spans`` (from, to; what
    was cut, joined where it touches) and ``kept``, the rest as binary, since a cut may go through a character. Rows equal in id and text count as
    one document; other rows with one id are told apart by a short checksum of their text.

    Of a bucket with more than ``most`` pieces, parts go to several tasks, and what none of them settles is compared once more.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.select("doc_id", F.xxhash64("text").bitwiseAND(F.lit(0xFFFF)).alias("version"), "text")
    pieces = texts.mapInArrow(_pieces(length), "bucket long, whole long, doc_id long, at long, count int")
    bucket, equal = Window.partitionBy("bucket"), Window.partitionBy("bucket", "whole")
    place = F.struct("doc_id", "at")
    judged = pieces.repartition("bucket").select(
        "*",
        (F.col("whole").isNull() | (place > F.min(place).over(equal))).alias("covered"),
        (F.min("whole").over(bucket) < F.max("whole").over(bucket)).alias("several"),
        F.count("*").over(bucket).alias("rows"),
    )
    found = written(judged.filter("covered or several"))
    ends = _settled(texts, found.filter("not covered"), length, most)
    spans = found.filter("covered").select("doc_id", "at", "count").union(ends)
    start = F.shiftright("at", 16).cast("int")
    own = spans.groupBy("doc_id", F.col("at").bitwiseAND(F.lit(0xFFFF)).alias("version")).agg(
        F.collect_list(F.struct(start.alias("from"), (start + F.col("count") + (length - 1)).alias("to"))).alias("spans")
    )
    return _with(texts, own).select("doc_id", "text", "spans").mapInArrow(_cut, "doc_id long, n_bytes long, spans array<struct<from: int, to: int>>, kept binary")


def _few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Smaller batches, since some texts are long."""
    for batch in batches:
        for begin in range(0, len(batch), 500):
            yield batch.slice(begin, 500)


def _with(texts: DataFrame, found: DataFrame, how: str = "left") -> DataFrame:
    """Texts with what was found in them; ids may be null."""
    x, y = texts.alias("x"), found.alias("y")
    return x.join(y, F.col("x.doc_id").eqNullSafe(F.col("y.doc_id")) & (F.col("x.version") == F.col("y.version")), how).drop(F.col("y.doc_id"), F.col("y.version"))


def _named(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Identifiers of longer strings from those of two parts."""
    out = left * _LEFT
    out += right * _RIGHT
    out ^= out >> np.uint64(32)
    return out


def _identifiers(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Identifiers of all grams, and of all strings of ``length`` bytes; last, the size of a gram."""
    gram = 1 << max(0, (length // 3).bit_length() - 1)
    now, size = _BYTES[data], 1
    grams = now
    while 2 * size <= length:
        now, size = _named(now[:-size], now[size:]), 2 * size
        if size == gram:
            grams = now
    if size < length:
        now = _named(now[: size - length], now[length - size :])
    return grams, now, gram


def _least(grams: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    out, size = grams, 1
    while 2 * size <= width:
        out, size = np.minimum(out[:-size], out[size:]), 2 * size
    return np.minimum(out[: size - width], out[width - size :]) if size < width else out


def _pieces(length: int):
    """Turns texts into pieces: ``count`` strings from ``at`` (start and version) on, their bucket, and an identifier of them all.

    A piece that came before among the rows at hand is known to be covered; it has no identifier, and neighbours are joined.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in byte_chunks(batch.column(2)):
                part = batch.slice(row, len(offsets) - 1)
                yield from chunk_pieces(part.column(0), part.column(1).to_numpy(), data, offsets)

    def chunk_pieces(doc_id: pa.Array, version: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
        found = [_slice_pieces(data, offsets, begin, length) for begin in range(0, len(data), SLICE)]
        if not found:
            return
        bucket, whole, first, count = map(np.concatenate, zip(*found))
        row = np.searchsorted(offsets, first, "right") - 1
        at = (first - offsets[row] << 16) | version[row]
        known = _had_before(whole, doc_id.fill_null(_NO_ID).to_numpy()[row], at)
        joined = np.zeros(len(at), bool)
        joined[1:] = known[1:] & known[:-1] & (row[1:] == row[:-1]) & (first[1:] == (first + count)[:-1])
        heads = np.flatnonzero(~joined)
        if len(heads):
            count = np.add.reduceat(count, heads)
        known, row, at = known[heads], row[heads], at[heads]
        own = np.where(known, _named(at.astype(np.uint64), row.astype(np.uint64)), bucket[heads])
        yield pa.RecordBatch.from_arrays(
            [pa.array(own.view(np.int64)), pa.array(whole[heads].view(np.int64), mask=known), doc_id.take(pa.array(row)), pa.array(at), pa.array(count.astype(np.int32))],
            names=["bucket", "whole", "doc_id", "at", "count"],
        )

    return pieces


_NO_ID = np.iinfo(np.int64).min


def _had_before(names: np.ndarray, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which strings of a block come earlier in it, too."""
    order = np.lexsort((at, ids, names))
    new = np.ones(len(order), bool)
    new[1:] = names[order][1:] != names[order][:-1]
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    out = np.empty(len(order), bool)
    out[order] = (ids[order] != ids[first]) | (at[order] != at[first])
    return out


def _slice_pieces(data: np.ndarray, offsets: np.ndarray, begin: int, length: int) -> tuple[np.ndarray, ...]:
    """Bucket, identifier, first string and number of strings of the pieces that begin in one slice of the joined texts."""
    part = data[begin : min(begin + SLICE + length - 1, int(offsets[-1]))]
    if len(part) < length:
        return np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    grams, names, gram = _identifiers(part, length)
    least = _least(grams, length - gram + 1)
    crossing = np.zeros(len(names) + 1, np.int64)  # strings that would run over the end of a text
    ends = offsets[1:][(offsets[1:] > begin) & (offsets[1:] < begin + len(part))] - begin
    np.add.at(crossing, np.clip(ends - length + 1, 0, len(names)), 1)
    np.add.at(crossing, np.clip(ends, 0, len(names)), -1)
    strings = np.flatnonzero(np.cumsum(crossing[:-1]) == 0)
    least = least[strings]
    new = np.ones(len(strings), bool)
    passed = grams[strings[:-1]] == least[:-1]  # the least gram was the first one, the next string has another
    new[1:] = (least[1:] != least[:-1]) | passed | (strings[1:] != strings[:-1] + 1)
    heads = np.flatnonzero(new)
    first = strings[heads]
    count = np.diff(np.append(heads, len(strings)))
    whole = _named(_named(names[first], names[first + count - 1]), count.astype(np.uint64))
    return least[heads], whole, first + begin, count


def _contexts(length: int):
    """Turns texts with their pieces into one row for each piece, with the text that its strings cover."""

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_rows(batches):
            listed = batch.column(2)
            row = np.repeat(np.arange(len(batch)), np.diff(listed.offsets.to_numpy()))
            fields = dict(zip(("bucket", "part", "shared", "at", "count"), listed.flatten().flatten()))
            begin = fields["at"].to_numpy() >> 16
            text = _byte_texts(batch.column(1))
            cut = [text[r][b : b + c + length - 1] for r, b, c in zip(row, begin, fields["count"].to_numpy())]
            yield pa.RecordBatch.from_arrays([*fields.values(), batch.column(0).take(pa.array(row)), pa.array(cut, pa.binary())], names=[*fields, "doc_id", "text"])

    return contexts


def _byte_texts(texts: pa.Array) -> list[bytes]:
    """Texts as bytes. Arrow never lets go of a memoryview that it made an array of, so workers would keep every text that they have read."""
    return [text.as_buffer().to_pybytes() for text in texts]


def _settled(texts: DataFrame, pieces: DataFrame, length: int, most: int) -> DataFrame:
    """The covered strings (``doc_id``, ``at``, ``count``) of pieces whose bucket holds different ones."""
    parts = F.ceil(F.col("rows") / most)
    piece = F.struct("bucket", F.pmod(F.xxhash64("doc_id", "at"), parts).cast("int").alias("part"), (parts > 1).alias("shared"), "at", "count")
    own = pieces.groupBy("doc_id", F.col("at").bitwiseAND(F.lit(0xFFFF)).alias("version")).agg(F.collect_list(piece).alias("pieces"))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _whole_buckets(batches):
            offsets = np.frombuffer(block["text"].buffers()[1], np.int32)[block["text"].offset :][: len(block) + 1].astype(np.int64)
            names = _identifiers(np.frombuffer(block["text"].buffers()[2], np.uint8), length)[1]
            count = block["count"].to_numpy()
            row = np.repeat(np.arange(len(count)), count)
            step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            names = names[offsets[row] + step]
            at = block["at"].to_numpy()[row] + (step << 16)
            covered = _had_before(names, block["doc_id"].fill_null(_NO_ID).to_numpy()[row], at)
            told = covered | block["shared"].to_numpy(zero_copy_only=False)[row]
            joined = np.zeros(len(row), bool)
            joined[1:] = covered[1:] & covered[:-1] & (row[1:] == row[:-1])
            heads = np.flatnonzero(~joined)
            size = np.diff(np.append(heads, len(row)))[told[heads]]
            heads = heads[told[heads]]
            yield pa.RecordBatch.from_arrays(
                [block["doc_id"].take(pa.array(row[heads])), pa.array(at[heads]), pa.array(size.astype(np.int32)), pa.array(names[heads].view(np.int64), mask=covered[heads])],
                names=["doc_id", "at", "count", "name"],
            )

    cut = _with(texts, own, "inner").select("doc_id", "text", "pieces").mapInArrow(_contexts(length), "bucket long, part int, shared boolean, at long, count int, doc_id long, text binary")
    dealt = cut.repartition("bucket", "part").sortWithinPartitions("bucket", "part")
    found = written(dealt.mapInArrow(settle, "doc_id long, at long, count int, name long"))
    place = F.struct("doc_id", "at")
    across = found.filter("name is not null").withColumn("first", F.min(place).over(Window.partitionBy("name"))).filter(place > F.col("first"))
    return found.filter("name is null").union(across.drop("first")).drop("name")


class _Block(dict):
    """Columns of a block by name; its length is that of its rows."""

    def __len__(self) -> int:
        return len(next(iter(self.values())))


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    """Blocks of sorted rows that never end within a part of a bucket."""
    held: list[pa.RecordBatch] = []

    def block(parts: list[pa.RecordBatch]) -> _Block:
        table = pa.Table.from_batches(parts).combine_chunks()
        return _Block({name: table[name].chunk(0) for name in table.column_names})

    for batch in batches:
        if not len(batch):
            continue
        bucket, part = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        last = int(np.argmax((bucket == bucket[-1]) & (part == part[-1])))
        if last or held and (held[-1].column(0)[-1], held[-1].column(1)[-1]) != (batch.column(0)[0], batch.column(1)[0]):
            if held or last:
                yield block([*held, batch.slice(0, last)] if last else held)
            held = []
        held.append(batch.slice(last))
    if held:
        yield block(held)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the spans out of the texts."""
    for batch in _few_rows(batches):
        sizes, spans, kept = [], [], []
        for data, own in zip(_byte_texts(batch.column(1)), batch.column(2)):
            sizes.append(len(data))
            joined: list[dict[str, int]] = []
            for span in sorted(own.as_py() or [], key=lambda s: s["from"]):
                if joined and span["from"] <= joined[-1]["to"]:
                    joined[-1]["to"] = max(joined[-1]["to"], span["to"])
                else:
                    joined.append(span)
            edges = [0, *(edge for span in joined for edge in span.values()), len(data)]
            spans.append(joined)
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])) if joined else data)
        kind = pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "spans", "kept"])
