"""Count tokens per section of a document while encoding each document only once, as a whole."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("first", "last", "most")
#: The pattern above would run out of its stack on longer runs of white space (Unicode's, as in the pattern).
MOST_BLANKS = 50_000
_LONG_BLANK = re.compile(r"[ \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % MOST_BLANKS)


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding, and every token's length in bytes."""
    pieces = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    lengths = np.zeros(max(pieces.values()) + 1, np.int64)
    for piece, number in pieces.items():
        lengths[number] = len(piece)
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=pieces, special_tokens={}), lengths


def _encoded(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a whole text.

    A run of white space is one piece but for its last character, which goes with the word after it. Long runs
    are encoded as such pieces without the pattern, and the texts around them as usual, which gives the same ids.
    """
    found, at = [], 0
    for run in _LONG_BLANK.finditer(text):
        end = run.end() - (run.end() < len(text))
        found += [encoding.encode_to_numpy(text[at : run.start()], disallowed_special=()), np.array(encoding._encode_single_piece(text[run.start() : end]), np.uint32)]
        at = end
    return np.concatenate([*found, encoding.encode_to_numpy(text[at:], disallowed_special=())])


def section_tokens(starts: np.ndarray, ends: np.ndarray, sections: np.ndarray, rule: str) -> np.ndarray:
    """Tokens per section; token spans and section starts are sorted, sections follow on each other.

    A token over a boundary goes to the section of its first byte, of its last, or to the one that holds
    most of it (the earliest of equals).
    """
    first = np.searchsorted(sections, starts, "right") - 1
    last = np.searchsorted(sections, ends - 1, "right") - 1
    owner = last if rule == "last" else first.copy()
    if rule == "most":
        edges = np.append(sections, np.iinfo(np.int64).max)
        for t in np.flatnonzero(first != last):
            cuts = np.clip(edges[first[t] : last[t] + 2], starts[t], ends[t])
            owner[t] += int(np.argmax(np.diff(cuts)))
    return np.bincount(owner, minlength=len(sections))


def count_section_tokens(docs: DataFrame, ranks_file: str, rule: str = "first") -> DataFrame:
    """Count the tokens of every line of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A section is a line with its line end. Tokens may
    reach over a boundary; ``rule`` (``first``, ``last`` or ``most``) says which section gets them, so sections always add
    up to the document. Returns for each row ``doc_id``, ``n_tokens`` and ``sections``, an array in order of ``start`` (byte
    offset), ``n_bytes`` and ``n_tokens``. Null and empty texts have no tokens and no sections.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    with open(ranks_file, "rb") as file:
        ranks = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, lengths = _encoding(ranks)
        for batch in batches:
            for begin in range(0, len(batch), 256):
                part = batch.slice(begin, 256)
                totals, starts, sizes, tokens = [], [], [], []
                for text in part.column(1).to_pylist():
                    text = text or ""
                    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
                    ends = np.cumsum(lengths[_encoded(encoding, text)])
                    lines = np.concatenate([[0], np.flatnonzero(data[:-1] == 10) + 1]) if len(data) else np.empty(0, np.int64)
                    totals.append(len(ends))
                    starts.append(lines)
                    sizes.append(np.diff(np.append(lines, len(data))) if len(data) else lines)
                    tokens.append(section_tokens(np.append(0, ends[:-1]), ends, lines, rule) if len(data) else lines)
                bounds = np.cumsum([0, *map(len, starts)]).astype(np.int32)
                fields = [pa.array(np.concatenate(x).astype(np.int64)) for x in (starts, sizes, tokens)]
                sections = pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(fields, ["start", "n_bytes", "n_tokens"]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(totals, pa.int64()), sections], names=["doc_id", "n_tokens", "sections"]
                )

    schema = "doc_id long, n_tokens long, sections array<struct<start: long, n_bytes: long, n_tokens: long>>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, schema)
