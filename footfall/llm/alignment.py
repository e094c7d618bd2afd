"""Align the tokens of two tokenizers over whole texts, and count which token ids stand for each other.

The first tokenizer is a byte-level BPE of the tokenizers library, the second a sentencepiece model with
byte fallback. The character offsets of the one and the spans of the other are coarse cuts. Where tokens
share a character, as parts of a multibyte character or as fallback bytes do, the bytes that they decode
to set the exact ends. A sweep over both lists of ends then links all tokens that overlap.

Neither tokenizer joins a word with a space or line feed after it. So a text is a sequence of words, each led by its white
space, and each different word is aligned once. Tasks describe a chunk of texts at a time by its different
words and its different pairs of ids. Pairs are counted over the whole corpus, and each chunk gets the
counts of its own pairs back.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from footfall.llm.common import Recent, small_batches, staged, widened
from footfall.llm.subwords import byte_letters

CHUNK = 4 << 20  # characters of text that share one table of pairs
CACHED_WORDS = 100_000
LEARNT_WORDS = 5_000  # so many new words are aligned together
# White space as both tokenizers see it: Python's, without the separators U+001C to U+001F. Words end before a space or
# line feed only, as pieces may hold other white space.
_BLANK, _OTHER, _FULL = r"[^\S\x1c-\x1f]", r"[^\S\x1c-\x1f \n]", r"[\S\x1c-\x1f]"
_WORDS = re.compile(rf"{_BLANK}*{_FULL}+(?:{_OTHER}{_BLANK}*{_FULL}+)*(?:{_OTHER}{_BLANK}*\Z)?|{_BLANK}+")
_COUNTS = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"


# A word's alignment: numbers of its tokens in both vocabularies and of their groups; the groups' ids, as in
# "a1,a2|b1;a3|b2,b3"; and for every link the first id times 2**32 plus the second, as 64-bit integers.
Aligned = tuple[int, int, int, str, bytes]


def refined_ends(starts: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Exact ends of tokens from the spans of whole characters that they touch and the bytes that they decode to.

    A span that the next one leaves alone ends in a coarse cut. Between such cuts, decoded bytes count on.
    """
    fresh = np.ones(len(starts), bool)
    fresh[1:] = (ends[:-1] > starts[:-1]) & (starts[1:] >= ends[:-1])
    upto = np.cumsum(lengths)
    return upto + (starts - upto + lengths)[fresh][np.cumsum(fresh) - 1]


def align(ids_a: list[int], ends_a: list[int], ids_b: list[int], ends_b: list[int]) -> Aligned:
    """Links between two token lists over the same bytes; a group closes where both have an end."""
    groups, links, i, j, from_i, from_j = [], [], 0, 0, 0, 0
    while i < len(ids_a):
        links.append(ids_a[i] << 32 | ids_b[j])
        end_a, end_b = ends_a[i], ends_b[j]
        i += end_a <= end_b
        j += end_b <= end_a
        if end_a == end_b:
            one = str(ids_a[from_i]) if i == from_i + 1 else ",".join(map(str, ids_a[from_i:i]))
            other = str(ids_b[from_j]) if j == from_j + 1 else ",".join(map(str, ids_b[from_j:j]))
            groups.append(f"{one}|{other}")
            from_i, from_j = i, j
    return len(ids_a), len(ids_b), len(groups), ";".join(groups), struct.pack(f"<{len(links)}q", *links)


class Aligner(Recent):
    """Alignments of words seen lately; None where a tokenizer does not give a word's bytes back."""

    def __init__(self, first: str, second: bytes) -> None:
        super().__init__(CACHED_WORDS)
        self.first = Tokenizer.from_str(first)
        self.first.encode_special_tokens = True
        self.first.no_truncation()
        self.first.no_padding()
        self.second = SentencePieceProcessor(model_proto=second)
        byte = {letter: value for value, letter in enumerate(byte_letters())}
        names = {i: name for name, i in self.first.get_vocab().items()}
        self.bytes_a = [bytes(byte.get(c, 63) for c in names.get(i, "")) for i in range(max(names) + 1)]
        pieces = [self.second.id_to_piece(i) for i in range(self.second.vocab_size())]
        if any(re.search(r"[^\s▁][▁ \n]", piece) for piece in pieces):
            raise ValueError("the sentencepiece model has pieces that go on after a word's end")
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sizes_a, self.sizes_b = (np.array([len(x) for x in table]) for table in (self.bytes_a, self.bytes_b))

    def learn(self, words: list[str]) -> None:
        """Align new words. Those that end in white space stand alone, the others make up one text."""
        # The second tokenizer takes this letter for a space, so it never gives it back, and may join it with the next word.
        self.update(dict.fromkeys((word for word in words if "▁" in word), None))
        words = [word for word in words if "▁" not in word]
        ends_blank = [word for word in words if word[-1].isspace() and word[-1] not in "\x1c\x1d\x1e\x1f"]
        for word in ends_blank:
            # A single space alone would be an empty text to the second tokenizer.
            self._learn([word] if len(word) > 1 and word[0] == " " else [" a", word])
        others = list(set(words).difference(ends_blank))
        for i in range(0, len(others), LEARNT_WORDS):
            self._learn([" a", *others[i : i + LEARNT_WORDS]])  # the second tokenizer puts a space before every text

    def _learn(self, words: list[str]) -> None:
        text = "".join(words)
        data = text.encode()
        characters = np.append(np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80), len(data))
        found = self.first.encode(text, add_special_tokens=False)
        ids_a = np.array(found.ids, np.int64)
        spans_a = characters[np.array(found.offsets, np.int64).reshape(-1, 2)]
        pieces = self.second.encode(text[1:], return_type="proto").pieces
        ids_b = np.array([piece.id for piece in pieces], np.int64)
        # Its spans leave out the space that it adds.
        spans_b = np.array([(piece.begin, piece.end) for piece in pieces], np.int64).reshape(-1, 2) + 1
        if len(spans_b):
            spans_b[0, 0] = 0
        begins = np.cumsum([0] + [len(word.encode()) for word in words])
        sides = []
        for ids, spans, sizes in ((ids_a, spans_a, self.sizes_a), (ids_b, spans_b, self.sizes_b)):
            ends = refined_ends(spans[:, 0], spans[:, 1], sizes[ids])
            sides.append((np.searchsorted(spans[:, 0], begins).tolist(), ids.tolist(), ends.tolist()))
        (cuts_a, all_a, ends_a), (cuts_b, all_b, ends_b) = sides
        all_same = b"".join(map(self.bytes_a.__getitem__, all_a)) == data == b"".join(map(self.bytes_b.__getitem__, all_b))
        for i, word in enumerate(words):
            a, b = slice(cuts_a[i], cuts_a[i + 1]), slice(cuts_b[i], cuts_b[i + 1])
            own_a, own_b = all_a[a], all_b[b]
            same = all_same or b"".join(map(self.bytes_a.__getitem__, own_a)) == word.encode() == b"".join(map(self.bytes_b.__getitem__, own_b))
            self[word] = align(own_a, ends_a[a], own_b, ends_b[b]) if same else None

    def find(self, words: list[str]) -> list[Aligned | None]:
        self.trim()
        self.learn(self.unknown(words))
        return list(map(self.__getitem__, words))


class _Aligning:
    """What workers need to align; each builds its aligner once and keeps it for later tasks."""

    def __init__(self, first: str, second: bytes) -> None:
        self.settings = first, second

    @cached_property
    def aligner(self) -> Aligner:
        return Aligner(*self.settings)


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of each run of ``values``; ``ends`` holds 0 and the end of every run."""
    upto = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(upto[ends])


class _Chunk:
    """Texts of one task that are described together."""

    def __init__(self) -> None:
        self.kept, self.words, self.counts, self.size = [], [], [], 0

    def add(self, batch: pa.RecordBatch) -> None:
        texts = batch.column(1).to_pylist()
        split = [_WORDS.findall(" " + text) if text else [] for text in texts]
        self.kept.append(batch.column(0))
        self.counts += map(len, split)
        self.words.append(pa.array([word for own in split for word in own], pa.string()))
        self.size += sum(len(text or "") for text in texts)

    def described(self, aligner: Aligner) -> pa.RecordBatch:
        coded = pa.concat_arrays(self.words).dictionary_encode()
        codes, ends = coded.indices.to_numpy(), np.cumsum([0, *self.counts])
        found = aligner.find(coded.dictionary.to_pylist())
        whole = _sums(np.array([x is None for x in found], bool)[codes], ends) == 0  # texts that both tokenizers give back
        codes = codes[np.repeat(whole, self.counts)]
        ends = np.concatenate([[0], np.cumsum(np.where(whole, self.counts, 0))])
        found = [x or (0, 0, 0, "", b"") for x in found]

        totals = [pa.array(_sums(np.array([x[i] for x in found], np.int64)[codes], ends)) for i in range(3)]
        link_ends = np.cumsum([0] + [len(x[4]) // 8 for x in found])
        links = np.frombuffer(b"".join(x[4] for x in found), "<i8")
        totals.append(pa.array(_sums(np.diff(link_ends)[codes], ends)))
        names = [x[3] for x in found]
        digests, parts = [], []
        for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
            own = codes[start:end]
            parts.append(own.astype("<u4").tobytes())
            digests.append(hashlib.sha256(";".join([names[i] for i in own.tolist()]).encode()).hexdigest() if len(own) else "")

        uses = np.bincount(codes, minlength=len(found))
        pairs, places = np.unique(links, return_inverse=True)
        counts = np.bincount(places, np.repeat(uses, np.diff(link_ends)), len(pairs)).astype(np.int64)
        texts = pa.StructArray.from_arrays(
            [pa.concat_arrays(self.kept), *totals, pa.array(digests, pa.string()), pa.array(parts, pa.binary())],
            names=["kept", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "words"],
        )

        def one(values: pa.Array) -> pa.Array:
            return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

        columns = [pa.array([uuid.uuid4().hex]), one(texts), pa.array([places.astype("<u4").tobytes()]), pa.array([link_ends.astype("<i8").tobytes()]), one(pa.array(pairs)), one(pa.array(counts))]
        return pa.RecordBatch.from_arrays(columns, names=["chunk", "texts", "links", "link_ends", "pairs", "counts"])


def align_tokens(documents: DataFrame, first_path: str, second_path: str, *keep: str | Column) -> DataFrame:
    """``keep`` columns of each row of ``documents`` (text) with the alignment of its tokens in two vocabularies.

    Both tokenizers get the whole text with a space before it, and take special tokens as plain text. Adds

    * n_a, n_b: tokens of the byte-level BPE in ``first_path`` and of the sentencepiece model in ``second_path``,
    * n_groups, groups_sha256: runs of tokens between neighbouring places where both have an end, and a digest
      of their ids, written as ``a1,a2|b1;a3|b2,b3``,
    * n_links: pairs of tokens that overlap,
    * n_best: links whose pair of ids is the most frequent one of its second id, ties included,
    * count_sum: over all links, how often the corpus has their pair.

    Texts that are null or empty, or that a tokenizer does not give back byte for byte, have no tokens: their
    numbers are 0 and their digest is empty. Repeated rows count one by one. No documents give no rows.
    """
    with open(first_path, encoding="utf-8") as first, open(second_path, "rb") as second:
        aligning = documents.sparkSession.sparkContext.broadcast(_Aligning(first.read(), second.read()))
    rows = documents.select(F.struct(*keep).alias("kept"), "text")
    kept = rows.schema["kept"].dataType.simpleString()

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = _Chunk()
        for batch in (part for whole in batches for part in small_batches(whole, 1)):
            chunk.add(batch)
            if chunk.size >= CHUNK:
                yield chunk.described(aligning.value.aligner)
                chunk = _Chunk()
        if chunk.counts:
            yield chunk.described(aligning.value.aligner)

    counts = _COUNTS.replace(" bigint", ": bigint").replace(" string", ": string").replace(", ", ",")
    schema = f"chunk string, texts array<struct<kept:{kept},{counts},words:binary>>, links binary, link_ends binary, pairs array<bigint>, counts array<bigint>"
    chunks = staged(rows.mapInArrow(describe, schema), "alignments")

    own = chunks.select("chunk", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "of")).select("chunk", "place", "of.pairs", "of.counts")
    totals = staged(own.groupBy("pairs").agg(F.sum("counts").alias("n")), "pair-counts")
    second_id = F.col("pairs").bitwiseAND(0xFFFFFFFF)
    best = totals.groupBy(second_id.alias("id")).agg(F.max("n").alias("most"))
    # At most one row for each entry of the second vocabulary.
    marked = totals.join(F.broadcast(best), second_id == F.col("id")).select("pairs", "n", (F.col("n") == F.col("most")).alias("best"))
    priced = own.join(marked, "pairs").select(F.col("chunk").alias("of"), "place", "n", "best")

    def finish(described: pa.Table, prices: pa.Table) -> pa.Table:
        texts, links, link_ends = (described.column(name).combine_chunks() for name in ("texts", "links", "link_ends"))
        texts = texts.flatten()
        order = np.argsort(prices.column("place").to_numpy())
        places, ends = np.frombuffer(links[0].as_buffer(), "<u4"), np.frombuffer(link_ends[0].as_buffer(), "<i8")
        words = texts.field("words")
        codes = np.frombuffer(b"".join(words.to_pylist()), "<u4")
        text_ends = np.cumsum([0] + [len(x.as_buffer()) // 4 for x in words])
        added = []
        for name in ("best", "n"):
            values = prices.column(name).to_numpy().astype(np.int64)[order]
            added.append(pa.array(_sums(_sums(values[places], ends)[codes], text_ends)))
        names = ["kept", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
        return pa.Table.from_arrays([*(texts.field(name) for name in names), *added], names=[*names, "n_best", "count_sum"])

    described = chunks.select("chunk", "texts", "links", "link_ends").groupBy("chunk")
    result = widened(rows.drop("text").schema, f"{_COUNTS}, n_best bigint, count_sum bigint")
    return described.cogroup(priced.groupBy("of")).applyInArrow(finish, result).select("kept.*", *result.names[1:])
