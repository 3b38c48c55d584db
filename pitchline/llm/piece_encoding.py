"""Exact encoding and decoding with a SentencePiece model of the merging (BPE) type.

Such a model joins neighbouring pieces, best score first, until no join is in its vocabulary. The
encoder here reaches the same result from left to right: take the longest piece at a position
(Aho-Corasick), check by undoing merges that it can stand beside the piece before it, else try a
shorter one, and mark positions from which nothing fits so that no way is tried twice.

Words that are new in a number of texts take these steps side by side, as arrays (``WordsAtOnce``).
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = "▁"
#: Entries of each cache of a worker; with the texts they hold, about 20 MB.
CACHED_WORDS = 50_000
#: Words from this length on are encoded one by one and not kept.
LONG_WORD = 40
#: What is worked on at a time, so that arrays stay small however long texts are.
CHARACTERS_AT_ONCE, WORDS_AT_ONCE = 2_000_000, 50_000


class PieceEncoder:
    """Encodes texts to the ids that the model's own library gives, as little-endian 32-bit integers.

    Fits models that turn blanks into ``BLANK``, put one before the text, change nothing else, and have
    no piece with a blank after another character; others are refused.
    """

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib = self.library
        usual = [
            i for i in range(lib.get_piece_size())
            if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))
        ]
        self.ids = {lib.id_to_piece(i): i for i in usual}
        if any(BLANK in p.lstrip(BLANK) or (p[:2] == 2 * BLANK and p.strip(BLANK)) for p in self.ids):
            raise ValueError("the model has pieces that go on over a blank")
        if lib.normalize(" a  ﬁ ") != f"{BLANK}{BLANK}a{BLANK}{BLANK}ﬁ{BLANK}":
            raise ValueError("the model changes texts before it encodes them")
        self.scores = {p: lib.get_score(i) for p, i in self.ids.items()}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        letters = {c for p in self.ids for c in p}
        words = sorted((p for p in self.ids if len(p) > 1 and p.strip(BLANK)), key=lambda p: -self.scores[p])
        #: When a piece comes about; single characters are there from the start.
        self.rank = dict.fromkeys(letters, -1) | {p: k for k, p in enumerate(words)}
        self.parts: dict[str, tuple[str, str]] = {}
        for p in words:
            halves = self._merged(p, stop=p)
            if len(halves) == 2 and max(self.rank[h] for h in halves) < self.rank[p]:
                self.parts[p] = (halves[0], halves[1])
            else:
                del self.rank[p]  # merging never makes it
        self.shorter = {p: next((p[:k] for k in range(len(p) - 1, 0, -1) if p[:k] in self.rank), None) for p in self.rank}
        self.matches = ahocorasick.Automaton()
        for p in self.rank:
            self.matches.add_word(p, (len(p) - 1, p))
        self.matches.make_automaton()
        self.splits_lines = "\n" not in letters
        self.fits = _Cache(self._fit)
        self.packed = {p: np.array([i], "<u4").tobytes() for p, i in self.ids.items()}
        self.line_end = self._packed(["\n"])
        self.blank = self._packed([BLANK])
        self.words, self.inner, self.blanks = _Cache(self._word), _Cache(self._encode), _Cache(self._blank_run)
        self.begin, self.end = (np.array([i], "<u4").tobytes() for i in (lib.bos_id(), lib.eos_id()))
        self.at_once = WordsAtOnce(self.rank, self.parts, self.shorter, self.ids)

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; words that are not known yet are encoded together."""
        if len(texts) > 1 and sum(map(len, texts)) > CHARACTERS_AT_ONCE:
            half = len(texts) // 2
            return self.encode_all(texts[:half]) + self.encode_all(texts[half:])
        words: set[str] = set()
        for text in texts:
            words.update(text.replace(BLANK, " ").split(" "))
        lined = {w for w in words if "\n" in w} if self.splits_lines else set()
        inner: set[str] = set()
        for word in lined:
            first, *rest = word.split("\n")
            words.add(first)
            inner.update(rest)
        new = self.words.recall(words)
        self._learn(self.words, new - lined, BLANK)
        self._learn(self.inner, self.inner.recall(inner), "")
        self.words.update((w, self._word(w)) for w in new & lined if len(w) < LONG_WORD)
        return [self.encode(text) for text in texts]

    def _learn(self, cache: _Cache, words: set[str], before: str) -> None:
        new = [w for w in words if 0 < len(w) < LONG_WORD]
        for start in range(0, len(new), WORDS_AT_ONCE):
            part = new[start : start + WORDS_AT_ONCE]
            found = self.at_once.encode([before + w for w in part])
            cache.update((w, self._encode(before + w) if ids is None else ids) for w, ids in zip(part, found))

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, begin and end ids included."""
        if not text:
            return self.begin + self.end
        words = text.replace(BLANK, " ").split(" ")
        if "" not in words:
            return b"".join([self.begin, *map(self.words.__getitem__, words), self.end])
        out, run = [self.begin], 0
        for word in words:
            if not word:
                run += 1
                continue
            ids = self.words[word]
            if run and ids.startswith(self.blank):
                run, ids = run + 1, ids[4:]
            out += [self.blanks[run], ids] if run else [ids]
            run = 0
        return b"".join([*out, self.blanks[run] if run else b"", self.end])

    def decode(self, ids: bytes) -> str:
        return self.library.decode(np.frombuffer(ids, "<u4").tolist())

    def _word(self, word: str) -> bytes:
        if not self.splits_lines or "\n" not in word:
            return self._encode(BLANK + word)
        first, *rest = word.split("\n")
        return self.line_end.join([self.words[first] if first else self.blank, *map(self.inner.__getitem__, rest)])

    def _encode(self, text: str) -> bytes:
        longest: list[str | None] = [None] * len(text)
        for last, (reach, piece) in self.matches.iter(text):
            longest[last - reach] = piece  # a match that ends later is longer
        failed = bytearray(len(text) + 1)
        pieces: list[str] = []
        at = 0
        piece = None
        while at < len(text):
            piece = piece or longest[at] or text[at]
            end = at + len(piece)
            if not failed[end] and (not pieces or self.fits[pieces[-1], piece]):
                pieces.append(piece)
                at, piece = end, None
                continue
            piece = self.shorter.get(piece)
            if piece is None:
                failed[at] = 1
                piece = pieces.pop()
                at -= len(piece)
        return self._packed(pieces)

    def _fit(self, pair: tuple[str, str]) -> bool:
        """Whether merging the joined text would leave these two pieces.

        Going back in time, undo the younger of the pieces that meet at the border. Had the two that
        then meet a merge that came before the one just undone, it would have crossed the border.
        """
        rank, parts = self.rank, self.parts
        left, right = pair
        if left not in rank or right not in rank:
            return True
        left_next = right_next = len(rank) + 1
        while True:
            joined = rank.get(left + right)
            if joined is not None and joined < left_next and joined <= right_next:
                return False
            if rank[left] > rank[right]:
                left_next = rank[left]
                left = parts[left][1]
            elif rank[right] >= 0:
                right_next = rank[right]
                right = parts[right][0]
            else:
                return True

    def _merged(self, text: str, stop: str | None = None) -> list[str]:
        """The plain merging rule, used for pieces and blanks; ``stop`` is a piece not to be made."""
        pieces: list[str] = list(text)
        after, before = list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        queue: list[tuple[float, int, str]] = []

        def offer(i: int) -> None:
            if 0 <= i and after[i] < len(pieces) and (new := pieces[i] + pieces[after[i]]) in self.scores and new != stop:
                heapq.heappush(queue, (-self.scores[new], i, new))

        for i in range(len(text)):
            offer(i)
        while queue:
            _, i, new = heapq.heappop(queue)
            j = after[i]
            if not pieces[i] or j >= len(pieces) or pieces[i] + pieces[j] != new:
                continue
            pieces[i], pieces[j] = new, ""
            after[i] = after[j]
            if after[j] < len(pieces):
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [p for p in pieces if p]

    def _blank_run(self, length: int) -> bytes:
        return self._packed(self._merged(BLANK * length))

    def _packed(self, pieces: list[str]) -> bytes:
        return b"".join([self.packed.get(p) or self._as_bytes(p) for p in pieces])

    def _as_bytes(self, character: str) -> bytes:
        return np.array([self.bytes[b] for b in character.encode("utf-8", "replace")], "<u4").tobytes()


class _Cache(dict):
    """Results by argument; long arguments are not kept.

    When it is full, all results become old ones; an old one that is asked for again is kept, the others go next time.
    """

    def __init__(self, make):
        self.make = make
        self.old: dict = {}

    def __missing__(self, key):
        out = self.old.get(key)
        if out is None:
            out = self.make(key)
        if isinstance(key, int) or len(key) < LONG_WORD:
            if len(self) >= CACHED_WORDS:
                self._age()
            self[key] = out
        return out

    def recall(self, keys: set) -> set:
        """Make room for the results of all these arguments; returns those that have none yet."""
        missing = keys.difference(self)
        if len(self) + len(missing) > CACHED_WORDS:
            self._age()
            missing = keys
        new = missing.difference(self.old)
        self.update((k, self.old[k]) for k in missing.difference(new))
        return new

    def _age(self) -> None:
        self.old = dict(self)
        self.clear()


class WordsAtOnce:
    """Encodes many words side by side: each turn moves every unfinished word by one piece, on or back.

    Pieces are numbered by age, single characters first, so the younger of two has the larger number.
    """

    def __init__(self, rank: dict[str, int], parts: dict[str, tuple[str, str]], shorter: dict[str, str | None], ids: dict[str, int]):
        number = {p: i for i, p in enumerate(sorted(rank, key=rank.__getitem__))}
        self.size, self.letters = len(number), sum(k < 0 for k in rank.values())
        self.length = np.array([len(p) for p in number])
        self.ids = np.array([ids.get(p, 0) for p in number], "<u4")
        self.shorter = np.array([number.get(shorter[p], -1) for p in number])
        halves = [parts.get(p, (p, p)) for p in number]
        self.first, self.last = (np.array([number[h[side]] for h in halves]) for side in (0, 1))
        joins = {
            number[p[:k]] * self.size + number[p[k:]]: i
            for p, i in number.items() for k in range(1, len(p)) if p[:k] in number and p[k:] in number
        }
        self.joins, self.joined = pd.Index(list(joins)), np.array([*joins.values(), self.size])
        #: Characters by code point; -1 for those that the model spells as bytes, and for the blank between words.
        self.letter = np.full(0x110000, -1, np.int32)
        for p in number:
            if len(p) == 1 and p in ids and p != " ":
                self.letter[ord(p)] = number[p]
        #: Beginnings of pieces, pieces themselves first, how a character leads from one to the next, and the longest piece in each.
        starts = dict(number)
        for p in number:
            for k in range(2, len(p)):
                starts.setdefault(p[:k], len(starts))
        steps = {starts[p[:-1]] * self.letters + number[p[-1]]: i for p, i in starts.items() if len(p) > 1}
        self.steps, self.reached = pd.Index(list(steps)), np.array(list(steps.values()))
        self.longest = np.array([next(number[p[:k]] for k in range(len(p), 0, -1) if p[:k] in number) for p in starts])
        #: Pairs asked for lately, twice their number plus whether they fit.
        self.asked = np.full(1 << 19, -1)

    def encode(self, words: list[str]) -> list[bytes | None]:
        """The ids of each word, which must not be empty; None if it has characters that are spelled as bytes."""
        letters = self.letter[np.frombuffer((" ".join(words) + " ").encode("utf-32-le", "surrogatepass"), "<u4")]
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])
        plain = np.add.reduceat(letters < 0, starts, dtype=np.int64) == 1
        longest = self._longest(letters)
        before = np.full(len(letters), -1)  # the piece that ends where a position begins
        failed = np.zeros(len(letters), bool)
        at, end = starts[plain], ends[plain]
        piece = longest[at]
        while len(at):
            reach = at + self.length[piece]
            good = ~failed[reach]
            ask = np.flatnonzero(good & (before[at] >= 0))
            good[ask] = self._fit(before[at[ask]], piece[ask])
            before[reach[good]] = piece[good]
            at = np.where(good, reach, at)
            piece = np.where(good, longest[at], self.shorter[piece])
            back = np.flatnonzero(~good & (piece < 0))
            failed[at[back]] = True
            piece[back] = before[at[back]]
            at[back] -= self.length[piece[back]]
            going = at < end
            at, end, piece = at[going], end[going], piece[going]
        chosen = np.full(len(letters), -1)
        at, start = ends[plain], starts[plain]
        while len(at):
            piece = before[at]
            at = at - self.length[piece]
            chosen[at] = piece
            going = at > start
            at, start = at[going], start[going]
        places = np.flatnonzero(chosen >= 0)
        ids = self.ids[chosen[places]].tobytes()
        cuts = (4 * np.searchsorted(places, [*starts, len(letters)])).tolist()
        return [ids[a:b] if ok else None for a, b, ok in zip(cuts, cuts[1:], plain.tolist())]

    def _longest(self, letters: np.ndarray) -> np.ndarray:
        """The longest piece from each position on."""
        found = letters.astype(np.int64)
        at = np.flatnonzero(letters >= 0)
        reached, ahead = found[at], at + 1
        while len(at):
            step = self.steps.get_indexer(np.where(letters[ahead] < 0, -1, reached * self.letters + letters[ahead]))
            on = step >= 0
            at, ahead, reached = at[on], ahead[on] + 1, self.reached[step[on]]
            found[at] = self.longest[reached]
        return found

    def _fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging would leave these pairs, as ``PieceEncoder._fit`` tells for one."""
        pairs = left * self.size + right
        slots = (left * 7919 + right) % len(self.asked)
        known = self.asked[slots]
        new = np.flatnonzero(known >> 1 != pairs)
        if len(new):
            known[new] = 2 * pairs[new] + self._undo(left[new], right[new])
            self.asked[slots[new]] = known[new]
        return known & 1 == 1

    def _undo(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        fits = np.ones(len(left), bool)
        at = np.arange(len(left))
        left_next = right_next = np.full(len(left), self.size)
        while len(at):
            joined = self.joined[self.joins.get_indexer(left * self.size + right)]
            crossed = (joined < left_next) & (joined <= right_next)
            fits[at[crossed]] = False
            younger = (left > right) & (left >= self.letters)
            going = ~crossed & (younger | (right >= self.letters))
            left_next, right_next = np.where(younger, left, left_next)[going], np.where(younger, right_next, right)[going]
            left, right = np.where(younger, self.last[left], left)[going], np.where(younger, right, self.first[right])[going]
            at = at[going]
        return fits


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_pieces(docs: DataFrame, model_file: str, ids: bool = True, decoded: bool = True) -> DataFrame:
    """Encode every whole text and decode it again.

    ``docs`` needs ``doc_id`` and ``text`` (null: empty); other columns are ignored. Returns for each row
    ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian 32-bit integers),
    ``decoded_sha256`` (of the decoded text in UTF-8) and, if asked for, ``ids`` themselves. Without
    ``decoded`` nothing is decoded and that column is left out. An empty text has the begin and end ids.
    The model file is read here, so the machines that run the tasks need not have it.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    columns = ["doc_id long", "n_tokens long", "ids_sha256 string"]
    columns += ["decoded_sha256 string"] * decoded + ["ids array<int>"] * ids

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                found = encoder.encode_all([t or "" for t in part.column(1).to_pylist()])
                out = [part.column(0), pa.array([len(x) // 4 for x in found], pa.int64()), pa.array(map(sha, found), pa.string())]
                if decoded:
                    out.append(pa.array([sha(encoder.decode(x).encode()) for x in found], pa.string()))
                if ids:
                    ends = np.cumsum([0, *(len(x) // 4 for x in found)]).astype(np.int32)
                    out.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), "<i4"))))
                yield pa.RecordBatch.from_arrays(out, names=[c.split()[0] for c in columns])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, ", ".join(columns))
