"""Judge the quality of documents from their passages by attention-based multiple-instance learning.

Labels exist for whole documents only, while often just a part of one is bad. Every passage is
encoded on its own; gated attention, learned from the documents' labels, weighs the passages, and the
weighted sum of their representations gives the document's score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.llm.word_hashes import byte_chunks, hashed_words

PASSAGE_BYTES = 512
HIDDEN, GATES = 24, 12
KINDS = 8
WORDS = 512
SIZE = KINDS**3 + WORDS + 2
PART = 1 << 20


def _kinds() -> np.ndarray:
    """What kind of character each byte belongs to."""
    kinds = np.full(256, 6)
    for characters, kind in (("abcdefghijklmnopqrstuvwxyz", 0), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", 1), ("0123456789", 2), (" \t", 3), ("\r\n", 4), (".,;:'-", 5)):
        kinds[[ord(c) for c in characters]] = kind
    kinds[128:] = 7
    return kinds


_KIND = _kinds()


def passage_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (features by passage, first passage of each document) for chunks of documents.

    A passage has about ``PASSAGE_BYTES``; an empty text has one empty passage. Features are the frequencies of
    three-character shapes and of words (hashed to ``WORDS`` places), how often a word repeats the one before it, and how short the passage is.
    """
    words = hashed_words(texts)
    for _, data, offsets in byte_chunks(texts):
        _, hashes, bounds = next(words)
        passages = np.maximum(np.diff(offsets) // PASSAGE_BYTES, 1)
        first = np.concatenate([[0], np.cumsum(passages)])
        out = np.zeros((first[-1], SIZE), np.float32)
        size = np.zeros(first[-1])
        for begin in range(0, len(data), PART):
            row, owner = _passages(begin, min(begin + PART + 2, len(data)), offsets, passages, first)
            kind = _KIND[data[begin : begin + len(row)]]
            whole = np.flatnonzero(row[:-2] == row[2:])
            _count(out[:, : KINDS**3], owner[whole], (kind[whole] * KINDS + kind[whole + 1]) * KINDS + kind[whole + 2])
            size += np.bincount(owner[whole], minlength=len(size))
        spoken = np.zeros(len(size))
        for begin in range(0, len(hashes), PART // 8):
            end = min(begin + PART // 8, len(hashes))
            row, owner = _passages(begin, end, bounds, passages, first)
            _count(out[:, KINDS**3 : -2], owner, (hashes[begin:end] >> np.uint64(40)).astype(np.int64) % WORDS)
            spoken += np.bincount(owner, minlength=len(size))
            at = np.arange(begin, end)
            again = (hashes[at] == hashes[at - 1]) & (at > bounds[row])
            out[:, -2] += np.bincount(owner, again, len(size))
        size, spoken = np.maximum(size, 1), np.maximum(spoken, 1)
        out[:, : KINDS**3] = 4 * np.sqrt(out[:, : KINDS**3] / size[:, None])
        out[:, KINDS**3 : -2] = np.sqrt(out[:, KINDS**3 : -2] / spoken[:, None])
        out[:, -2] *= 4 / spoken
        out[:, -1] = 1 / np.sqrt(1 + size / 16)
        yield out, first[:-1]


def _passages(begin: int, end: int, bounds: np.ndarray, passages: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and passage of some bytes or words, by their share of the row."""
    at = np.arange(begin, end)
    row = np.searchsorted(bounds, at, "right") - 1
    share = (at - bounds[row]) / (bounds[row + 1] - bounds[row])
    return row, first[row] + np.minimum((share * passages[row]).astype(np.int64), passages[row] - 1)


def _count(out: np.ndarray, owner: np.ndarray, feature: np.ndarray) -> None:
    """Count features by passage; owners ascend, so only a few rows change."""
    if len(owner):
        low, high = int(owner[0]), int(owner[-1]) + 1
        out[low:high] += np.bincount((owner - low) * out.shape[1] + feature, minlength=(high - low) * out.shape[1]).reshape(high - low, -1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Passage encoder, gated attention over a document's passages, and a logistic score."""

    def __init__(self, bias: float, seed: int = 7):
        r = np.random.default_rng(seed)
        draw = lambda *shape: (r.standard_normal(shape) / math.sqrt(shape[0])).astype(np.float32)
        self.weights = {
            "encode": draw(SIZE, HIDDEN), "shift": np.zeros(HIDDEN, np.float32), "gate": draw(HIDDEN, GATES), "view": draw(HIDDEN, GATES),
            "attend": draw(GATES), "score": draw(HIDDEN), "bias": np.full(1, bias, np.float32),
        }

    def _forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        bag = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(x))))
        h = np.tanh(x @ w["encode"] + w["shift"])
        view, gate = np.tanh(h @ w["view"]), _sigmoid(h @ w["gate"])
        e = (view * gate) @ w["attend"]
        a = np.exp(e - np.maximum.reduceat(e, first)[bag])
        a /= np.add.reduceat(a, first)[bag]
        z = np.add.reduceat(a[:, None] * h, first)
        return {"bag": bag, "h": h, "view": view, "gate": gate, "a": a, "z": z, "p": _sigmoid(z @ w["score"] + w["bias"][0])}

    def scores(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self._forward(x, first)["p"]

    def _gradients(self, x: np.ndarray, first: np.ndarray, y: np.ndarray, decay: float) -> dict[str, np.ndarray]:
        w, f = self.weights, self._forward(x, first)
        h, view, gate, a, bag = f["h"], f["view"], f["gate"], f["a"], f["bag"]
        off = (f["p"] - y) / len(y)
        dz = (off[:, None] * w["score"])[bag]
        da = (h * dz).sum(1)
        de = a * (da - np.add.reduceat(a * da, first)[bag])
        dg = de[:, None] * w["attend"]
        dview, dgate = dg * gate * (1 - view**2), dg * view * gate * (1 - gate)
        dh = (a[:, None] * dz + dview @ w["view"].T + dgate @ w["gate"].T) * (1 - h**2)
        found = {
            "encode": x.T @ dh, "shift": dh.sum(0), "gate": h.T @ dgate, "view": h.T @ dview, "attend": (view * gate).T @ de,
            "score": f["z"].T @ off, "bias": off.sum(keepdims=True),
        }
        return {k: g + decay * w[k] * (k != "bias") for k, g in found.items()}

    def fit(self, x: np.ndarray, first: np.ndarray, y: np.ndarray, steps: int = 300, rate: float = 0.01, decay: float = 1e-4) -> AttentionModel:
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            for k, g in self._gradients(x, first, y, decay).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                self.weights[k] = (self.weights[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
        return self


def train_quality(docs: DataFrame, labels: DataFrame, max_docs: int = 3000, max_passages: int = 16) -> AttentionModel:
    """Fit the model on labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; others are ignored). At most ``max_docs`` documents, chosen by a
    hash of their id, are used for training, each with up to ``max_passages`` passages spread evenly over it; scoring has no such bounds. Without
    labels every document scores one half. Documents are chosen by their ids before any text is read.
    """
    known = labels.filter("quality in (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    chosen = known.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_docs).collect()
    ids = docs.sparkSession.createDataFrame(chosen, "doc_id long, quality int")
    rows = docs.join(F.broadcast(ids), "doc_id")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for x, first in passage_features(batch.column(0)):
                edges = np.append(first, len(x))
                taken = [np.unique(np.linspace(a, b - 1, min(b - a, max_passages)).astype(np.int64)) for a, b in zip(edges[:-1], edges[1:])]
                data = [x[t].astype(np.float16).tobytes() for t in taken]
                yield pa.RecordBatch.from_arrays([pa.array(data, pa.binary()), batch.column(1).slice(at, len(first))], names=["x", "quality"])
                at += len(first)

    bags, quality = [], []
    for row in rows.select("text", "quality").mapInArrow(encode, "x binary, quality int").toLocalIterator():
        bags.append(np.frombuffer(row.x, np.float16).reshape(-1, SIZE))
        quality.append(row.quality)
    if not bags:
        model = AttentionModel(0.0)
        model.weights["score"][:] = 0
        return model
    y = np.array(quality, np.float32)
    share = (y.sum() + 1) / (len(y) + 2)
    first = np.cumsum([0, *map(len, bags[:-1])])
    return AttentionModel(math.log(share / (1 - share))).fit(np.concatenate(bags).astype(np.float32), first, y)


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Score every whole text: ``doc_id`` and ``score`` from 0 (bad) to 1 (good) for each row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null counts as empty, and empty texts are scored, too.
    """
    weights = model.weights

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = AttentionModel(0.0)
        model.weights = weights
        for batch in batches:
            at = 0
            for x, first in passage_features(batch.column(1)):
                found = model.scores(x, first).astype(np.float64)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(first)), pa.array(found)], names=["doc_id", "score"])
                at += len(first)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")
