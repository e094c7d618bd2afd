"""Encode texts to subword ids, and decode them, with a minimal acyclic transducer for frequent words.

The tokenizer is a word-level byte-pair encoding read from its published file. Frequent words are
compiled with their ids into an automaton that shares both beginnings and endings. Each arc counts
the words that come before it, so the sum along a word is its number, and the number leads to its
ids. Workers map the compiled automaton into memory. A word that it lacks is merged pair by pair,
which gives exactly what the tokenizer gives.
"""

from __future__ import annotations

import hashlib
import json
import mmap
import re
import struct
import tempfile
import unicodedata
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import cache, cached_property
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.common import small_batches, widened

LEXICON_WORDS = 200_000
CACHED_PIECES = 150_000
LONG_WORD = 64  # bytes; longer words are merged one by one, which takes less than steps over all of them
WORD_END = "</w>"
_NEVER = 1 << 62
_SEPARATORS = re.compile("[\x1c-\x1f]")


@cache
def byte_letters() -> list[str]:
    """The printable character by which byte-level vocabularies write each byte.

    Printable Latin-1 bytes stand for themselves; the others take characters from 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class Subwords:
    """The tokenizer's vocabulary, merges and text rules."""

    def __init__(self, settings: str) -> None:
        parts = json.loads(settings)
        vocabulary = parts["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        tokens = vocabulary | self.special
        self.names = np.empty(max(tokens.values()) + 1, object)
        self.names[list(tokens.values())] = list(tokens)
        letters = byte_letters()
        self.inner = np.array([vocabulary[c] for c in letters])
        self.last = np.array([vocabulary[c + WORD_END] for c in letters])
        # Rank and merged id in one number, so that the smallest is the pair to merge next.
        self.merges = {vocabulary[a] << 32 | vocabulary[b]: rank << 32 | vocabulary[a + b] for rank, (a, b) in enumerate(parts["model"]["merges"])}
        self.pairs = np.array([*sorted(self.merges), _NEVER])
        self.ranks = np.array([*map(self.merges.get, self.pairs[:-1].tolist()), _NEVER])
        split = next(p for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")["pattern"]["Regex"]
        # The file's \s is Unicode white space, which leaves out the separators U+001C to U+001F.
        self.word = regex.compile(split.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}"))
        self.space = regex.compile(r"\p{White_Space}+")
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

    def pieces(self, text: str) -> list[str]:
        """Pieces between white space, in lower case. A special token is a piece led by a blank, as no other is."""
        found = []
        for i, piece in enumerate(self.specials.split(text) if "<|" in text else [text]):
            if i % 2:
                found.append(" " + piece)
                continue
            if not piece.isascii():
                # Lower case goes letter by letter, so a final sigma gets no form of its own.
                piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ")
            piece = piece.lower()
            # Python also splits at the separators U+001C to U+001F, which are no white space here.
            found += self.space.split(piece) if _SEPARATORS.search(piece) else piece.split()
        return found

    def words(self, piece: str) -> list[str]:
        """Words of a piece, each encoded on its own."""
        return [piece] if piece.isascii() and piece.isalpha() else self.word.findall(piece)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank and merged id of pairs of ids; ``_NEVER`` for pairs that do not merge."""
        pairs = left << 32 | right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.ranks[at], _NEVER)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word by repeated merging of the pair with the lowest rank, leftmost first."""
        by_length = defaultdict(list)
        for i, word in enumerate(words):
            by_length[len(word)].append(i)
        found = [b""] * len(words)
        for length, places in by_length.items():
            same = [words[i] for i in places]
            merged = map(self._merge_long, same) if length > LONG_WORD else self._merge_equal(same)
            for i, ids in zip(places, merged):
                found[i] = ids
        return found

    def _start(self, words: list[bytes]) -> np.ndarray:
        letters = np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)
        return np.hstack([self.inner[letters[:, :-1]], self.last[letters[:, -1:]]])

    def _merge_equal(self, words: list[bytes]) -> list[bytes]:
        """Merge words of one length together: each step merges one pair of every word that still has one."""
        found = [b""] * len(words)
        places = np.arange(len(words))
        ids = self._start(words)
        ranks = self.rank(ids[:, :-1], ids[:, 1:])

        def finish(rows: np.ndarray) -> None:
            data, size = ids[rows].astype("<u4").tobytes(), 4 * ids.shape[1]
            for i, place in enumerate(places[rows].tolist()):
                found[place] = data[i * size : (i + 1) * size]

        while ranks.size:
            at = ranks.argmin(1)
            best = ranks[np.arange(len(at)), at]
            more = best != _NEVER
            if not more.all():
                finish(~more)
                places, ids, ranks, at, best = places[more], ids[more], ranks[more], at[more], best[more]
            rows = np.arange(len(at))
            ids[rows, at] = best & 0xFFFFFFFF
            ids, ranks = _without(ids, at + 1), _without(ranks, at)
            for side in (at - 1, at):
                near = (side >= 0) & (side < ranks.shape[1])
                row, column = rows[near], side[near]
                ranks[row, column] = self.rank(ids[row, column], ids[row, column + 1])
        finish(np.full(len(places), True))
        return found

    def _merge_long(self, word: bytes) -> bytes:
        """Merge one long word with a heap of its pairs."""
        ids = self._start([word])[0]
        heap = [(rank, i) for i, rank in enumerate(self.rank(ids[:-1], ids[1:]).tolist()) if rank != _NEVER]
        heapify(heap)
        ids = ids.tolist()
        before, after = list(range(-1, len(ids) - 1)), list(range(1, len(ids) + 1))
        current = {i: rank for rank, i in heap}  # rank of the pair that starts at a place
        while heap:
            rank, i = heappop(heap)
            if current.get(i) != rank:
                continue
            gone = after[i]
            ids[i], ids[gone] = rank & 0xFFFFFFFF, -1
            current.pop(gone, None)
            after[i] = after[gone]
            if after[i] < len(ids):
                before[after[i]] = i
            for left in (before[i], i):
                current.pop(left, None)
                if left >= 0 and after[left] < len(ids):
                    rank = self.merges.get(ids[left] << 32 | ids[after[left]])
                    if rank is not None:
                        current[left] = rank
                        heappush(heap, (rank, left))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()


def _without(table: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """A table less one cell of each row."""
    keep = np.full(table.shape, True)
    keep[np.arange(len(table)), columns] = False
    return table[keep].reshape(len(table), table.shape[1] - 1)


def compile_lexicon(entries: dict[bytes, bytes]) -> bytes:
    """Minimal acyclic automaton of the words, with the ids of each, as one block of bytes."""
    words = sorted(entries.items())
    states: dict[tuple, int] = {}
    arcs: list[tuple] = []  # for each finished state, whether a word ends there, and its arcs
    sizes: list[int] = []

    def finish(ends: bool, below: list) -> int:
        key = (ends, *below)
        if key not in states:
            states[key] = len(arcs)
            arcs.append(key)
            sizes.append(ends + sum(sizes[target] for _, target in below))
        return states[key]

    path: list[list] = [[False, []]]  # open states of the last word
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            ends, below = path.pop()
            path[-1][1].append((last[len(path) - 1], finish(ends, below)))

    for word, _ in words:
        same = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        close(same)
        path += [[False, []] for _ in word[same:]]
        path[-1][0] = True
        last = word
    close(0)
    start = finish(*path[0])

    arrivals, targets, skips = array("q"), array("I"), array("I")  # one of each for every arc
    for state, (ends, *below) in enumerate(arcs):
        before = int(ends)
        for label, target in below:
            arrivals.append(state << 8 | label)
            targets.append(target)
            skips.append(before)
            before += sizes[target]
    arrivals.append(_NEVER)
    offsets = array("I", np.cumsum([0] + [len(ids) for _, ids in words]).tolist())
    parts = [arrivals.tobytes(), targets.tobytes(), skips.tobytes(), offsets.tobytes(), bytes(ends for ends, *_ in arcs), b"".join(ids for _, ids in words)]
    return struct.pack("<7q", start, *map(len, parts)) + b"".join(parts)


class Lexicon:
    """The compiled automaton, mapped into memory from an unnamed file that vanishes with the worker."""

    def __init__(self, block: bytes) -> None:
        with tempfile.TemporaryFile() as file:
            file.write(block)
            file.flush()
            self.map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        self.start, *sizes = struct.unpack_from("<7q", self.map)
        at, views = 56, []
        for size, kind in zip(sizes, ("<i8", "<u4", "<u4", "<u4", "?", "u1")):
            views.append(np.frombuffer(self.map, kind, size // np.dtype(kind).itemsize, at))
            at += size
        self.arrivals, self.targets, self.skips, self.offsets, self.ends, _ = views
        self.ids = at - sizes[-1]

    def find(self, words: list[bytes]) -> list[bytes | None]:
        """Each word's ids as little-endian 32-bit integers, or None. All words walk the automaton side by side."""
        letters = np.frombuffer(b"".join(words), np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        begins = np.cumsum(lengths) - lengths
        states, numbers = np.full(len(words), self.start), np.zeros(len(words), np.int64)
        found: list[bytes | None] = [None] * len(words)
        going, step = np.flatnonzero(lengths), 0
        while len(going):
            arrivals = states[going] << 8 | letters[begins[going] + step]
            arcs = np.searchsorted(self.arrivals, arrivals)
            known = self.arrivals[arcs] == arrivals
            going, arcs = going[known], arcs[known]
            states[going] = self.targets[arcs]
            numbers[going] += self.skips[arcs]
            step += 1
            over = lengths[going] == step
            ended = going[over]
            ended = ended[self.ends[states[ended]]]
            spans = self.ids + self.offsets[numbers[ended][:, None] + [0, 1]].astype(np.int64)
            for i, (a, b) in zip(ended.tolist(), spans.tolist()):
                found[i] = self.map[a:b]
            going = going[~over]
        return found


class Encoder(dict):
    """Ids, as bytes, of pieces between white space; pieces seen lately are kept."""

    def __init__(self, subwords: Subwords, lexicon: Lexicon) -> None:
        super().__init__()
        self.subwords, self.lexicon = subwords, lexicon

    def learn(self, pieces: Iterable[str]) -> None:
        """Add the pieces not yet known: their words come from the lexicon, or are merged if it lacks them."""
        new = {p: self.subwords.words(p) for p in set(pieces).difference(self)}
        words = list({w for own in new.values() for w in own})
        data = [w.encode("utf-8", "surrogatepass") for w in words]
        ids = dict(zip(words, self.lexicon.find(data)))
        unseen = [i for i, w in enumerate(words) if ids[w] is None]
        ids.update(zip([words[i] for i in unseen], self.subwords.merge([data[i] for i in unseen])))
        self.update((p, b"".join(map(ids.__getitem__, own))) for p, own in new.items())

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of whole texts as little-endian 32-bit integers."""
        if len(self) >= CACHED_PIECES:
            self.clear()
        split = [self.subwords.pieces(text) for text in texts]
        self.learn(chain.from_iterable(split))
        self.update((" " + token, struct.pack("<I", i)) for token, i in self.subwords.special.items())
        return (b"".join(map(self.__getitem__, pieces)) for pieces in split)

    def decode(self, ids: bytes) -> str:
        """Names of the tokens, joined by spaces, as the tokenizer defines no other way to join them."""
        return " ".join(self.subwords.names[np.frombuffer(ids, "<u4")].tolist())


def frequent_words(documents: DataFrame, subwords: Subwords, words: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of all texts."""

    def counted(pieces: Counter[str]) -> pa.RecordBatch:
        counts: Counter[str] = Counter()
        for piece, n in pieces.items():
            for word in subwords.words(piece):
                counts[word] += n
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: Counter[str] = Counter()
        for batch in (part for whole in batches for part in small_batches(whole, 0)):
            pieces.update(chain.from_iterable(map(subwords.pieces, batch.column(0).to_pylist())))
            if len(pieces) >= CACHED_PIECES:
                yield counted(pieces)
                pieces.clear()
        yield counted(pieces)

    found = documents.where("text is not null").select("text").mapInArrow(split, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return [r["word"] for r in found.orderBy(F.desc("n"), "word").limit(words).toLocalIterator()]


class _Coder:
    """What workers need to encode; each builds its encoder once and keeps it for later tasks."""

    def __init__(self, settings: str, lexicon: bytes) -> None:
        self.settings, self.lexicon = settings, lexicon

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(Subwords(self.settings), Lexicon(self.lexicon))


_SQL_TYPES = {pa.int64(): "bigint", pa.string(): "string", pa.list_(pa.int32()): "array<int>"}
RESULTS = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string(), "ids": pa.list_(pa.int32()), "decoded": pa.string()}


def encode_documents(documents: DataFrame, tokenizer_path: str, *keep: str | Column, results: Iterable[str] = tuple(RESULTS)) -> DataFrame:
    """``keep`` columns of each row of ``documents`` (doc_id, text) with its whole text encoded and decoded.

    Adds the ``results`` named: n_tokens, ids (array of int), decoded, ids_sha256 (of the ids as
    little-endian 32-bit integers) and decoded_sha256. A null text counts as empty and has no ids.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        settings = file.read()
    subwords = Subwords(settings)
    words = [w.encode("utf-8", "surrogatepass") for w in frequent_words(documents, subwords)]
    lexicon = compile_lexicon(dict(zip(words, subwords.merge(words))))
    coder = documents.sparkSession.sparkContext.broadcast(_Coder(settings, lexicon))
    rows = documents.select(F.struct(*keep).alias("row"), "text")
    added = {name: RESULTS[name] for name in results}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = coder.value.encoder
        for batch in (part for whole in batches for part in small_batches(whole, 1)):
            found: dict[str, list] = {name: [] for name in RESULTS}
            for ids in encoder.encode([text or "" for text in batch.column(1).to_pylist()]):
                decoded = encoder.decode(ids)
                values = len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest(), np.frombuffer(ids, "<i4"), decoded
                for name, value in zip(RESULTS, values):
                    if name in added:
                        found[name].append(value)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(found[name], kind) for name, kind in added.items())], names=["row", *added])

    columns = ", ".join(f"{name} {_SQL_TYPES[kind]}" for name, kind in added.items())
    return rows.mapInArrow(run, widened(rows.drop("text").schema, columns)).select("row.*", *added)
