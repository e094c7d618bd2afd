"""Token ids of whole corpora in bit-packed binary files that numpy reads at random.

A file holds the ids of its documents one after another, each in as few bits as the vocabulary needs.
Layout, all numbers little-endian:

    blocks       of BLOCK ids each (the last may be shorter): 64 ids fill as many 64-bit words as an id has bits
    offsets      of every block, and the end of the last one: 64 bits each
    starts       of every document among the file's ids, and the end of the last one: 64 bits each
    document ids 64 bits each; the smallest number stands for null
    trailer      magic number, bits of an id, ids in a block, blocks, documents: 64 bits each

Documents are sorted by doc_id over all files. Files are written by the tasks themselves to shared
storage, under names of their own. Only those that a finished task has listed are ever read, so a lost
executor leaves no half-written corpus.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import cached_property
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from footfall.llm.common import SLICE, Recent, small_batches, staged

BLOCK = 1 << 16
FILE_IDS = 1 << 28  # a task starts another file after so many ids
CACHED_WORDS = 400_000  # and as many older ones
NO_ID = -(1 << 63)
MAGIC = int.from_bytes(b"idblocks", "little")
_TRAILER = struct.Struct("<5Q")
_FILES = "task int, number int, file string, documents bigint, tokens bigint"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids of ``bits`` bits each, 64 of them to ``bits`` words; the last words are filled up with zeros."""
    lanes = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    lanes.reshape(-1)[: len(ids)] = ids
    lanes, words = np.ascontiguousarray(lanes.T), np.zeros((bits, len(lanes)), np.uint64)
    for lane in range(64):
        word, shift = divmod(lane * bits, 64)
        words[word] |= lanes[lane] << np.uint64(shift)
        if shift + bits > 64:
            words[word + 1] |= lanes[lane] >> np.uint64(64 - shift)
    return words.T.astype("<u8").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed data."""
    words = np.ascontiguousarray(np.frombuffer(data, "<u8").reshape(-1, bits).T)
    lanes, mask = np.empty((64, words.shape[1]), np.uint32), np.uint64((1 << bits) - 1)
    for lane in range(64):
        word, shift = divmod(lane * bits, 64)
        found = words[word] >> np.uint64(shift)
        if shift + bits > 64:
            found |= words[word + 1] << np.uint64(64 - shift)
        lanes[lane] = found & mask
    return lanes.T.reshape(-1)[:count]


class TokenWriter:
    """One file of documents."""

    def __init__(self, path: str, bits: int) -> None:
        files, name = pafs.FileSystem.from_uri(path)
        files.create_dir(name.rsplit("/", 1)[0], recursive=True)
        self.out = files.open_output_stream(name, compression=None)
        self.path, self.bits = path, bits
        self.held, self.waiting = [], 0
        self.offsets, self.starts, self.documents = [0], [0], []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.documents.append(NO_ID if doc_id is None else doc_id)
        self.starts.append(self.starts[-1] + len(ids))
        self.held.append(ids)
        self.waiting += len(ids)
        if self.waiting >= 16 * BLOCK:
            self._write(self.waiting // BLOCK * BLOCK)

    def _write(self, count: int) -> None:
        ids = np.concatenate([*self.held, np.zeros(0, np.uint32)])
        for at in range(0, count, BLOCK):
            block = pack(ids[at : min(at + BLOCK, count)], self.bits)
            self.out.write(block)
            self.offsets.append(self.offsets[-1] + len(block))
        self.held, self.waiting = [ids[count:]], len(ids) - count

    def close(self) -> None:
        self._write(self.waiting)
        for numbers in (self.offsets, self.starts, self.documents):
            self.out.write(np.array(numbers, "<i8").tobytes())
        self.out.write(_TRAILER.pack(MAGIC, self.bits, BLOCK, len(self.offsets) - 1, len(self.documents)))
        self.out.close()


class TokenReader:
    """Random access to one file: reads its tables once, then only the blocks asked for."""

    def __init__(self, path: str) -> None:
        files, name = pafs.FileSystem.from_uri(path)
        self.file = files.open_input_file(name)
        end = self.file.size() - _TRAILER.size
        magic, self.bits, self.block, blocks, documents = _TRAILER.unpack(self.file.read_at(_TRAILER.size, end))
        if magic != MAGIC:
            raise ValueError(f"{path} is no file of token ids")
        size = 8 * (blocks + 1 + documents + 1 + documents)
        self.offsets, self.starts, self.documents = np.split(np.frombuffer(self.file.read_at(size, end - size), "<i8"), [blocks + 1, blocks + documents + 2])

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from number ``start`` up to ``end`` of the file."""
        if start >= end:
            return np.zeros(0, np.uint32)
        first, last = start // self.block, (end - 1) // self.block
        data = self.file.read_at(int(self.offsets[last + 1] - self.offsets[first]), int(self.offsets[first]))
        return unpack(data, self.bits, end - first * self.block)[start - first * self.block :]

    def document(self, number: int) -> np.ndarray:
        """All ids of the document that stands at place ``number`` in the file."""
        return self.ids(int(self.starts[number]), int(self.starts[number + 1]))

    def checksums(self) -> Iterator[int]:
        """CRC-32 of each document's ids as little-endian 32-bit integers; reads a few blocks at a time."""
        begin, data, end = 0, memoryview(b""), 0
        for start, stop in zip(self.starts[:-1].tolist(), self.starts[1:].tolist()):
            value = 0
            while start < stop:
                if start >= end:
                    begin, end = start, min(int(self.starts[-1]), start + 16 * self.block)
                    data = memoryview(self.ids(begin, end).astype("<u4").tobytes())
                upto = min(stop, end)
                value = crc32(data[4 * (start - begin) : 4 * (upto - begin)], value)
                start = upto
            yield value


class TextEncoder(Recent):
    """Ids of whole texts, as the tokenizers library gives them without special tokens, truncation or padding.

    Where a tokenizer drops white space and it parts its words, the library gets each new word once, and
    words seen lately are kept. Otherwise it gets whole texts. Words of letters a-z are looked up without
    capitals and without the mark after them, if the tokenizer treats these alike.
    """

    def __init__(self, settings: str) -> None:
        super().__init__(CACHED_WORDS)
        self.tokenizer = Tokenizer.from_str(settings)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        blank = " \t\n\v\f\r"
        self.by_word = not self._ids(blank) and all(self._ids(f"a{c}b") == self._ids("a") + self._ids("b") for c in blank)
        self.marks = {"": b""} | {c: np.array(self._ids(c), "<u4").tobytes() for c in ".,"}
        self.plain = all(self._ids(f"Ab{c}") == self._ids("ab") + self._ids(c) for c in self.marks)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, words: list[str]) -> None:
        """Encode new words as one text; the offsets of its tokens tell which word each belongs to."""
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = np.fromiter((start for start, _ in found.offsets), np.int64, len(found))
        cuts = (4 * np.searchsorted(starts, ends)).tolist()
        ids = np.array(found.ids, "<u4").tobytes()
        self.update(zip(words, (ids[a:b] for a, b in zip([0, *cuts], cuts))))

    def _find(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian 32-bit integers."""
        self.trim()
        new, forms = self.unknown(words), []
        if self.plain:
            rest = []
            for word in new:
                mark = word[-1:] if word[-1:] in self.marks else ""
                stem = word[: len(word) - len(mark)]
                if stem.isascii() and stem.isalpha():
                    forms.append((word, stem.lower(), mark))
                else:
                    rest.append(word)
            new = rest + self.unknown({stem for _, stem, _ in forms})
        if new:
            self._learn(new)
        self.update((word, self[stem] + self.marks[mark]) for word, stem, mark in forms)
        return list(map(self.__getitem__, words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and the number of ids up to each text's end, from 0 on."""
        texts = texts.fill_null("")
        if not self.by_word:
            found = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
            return np.concatenate([np.zeros(0, np.uint32), *found]), np.cumsum([0, *map(len, found)])
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        ids = self._find(words.dictionary.to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat, at = np.frombuffer(b"".join(ids), "<u4"), words.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[at])])
        places = np.repeat((np.cumsum(sizes) - sizes)[at] - ends[:-1], sizes[at])
        places += np.arange(ends[-1])
        return flat[places], ends[np.concatenate([[0], np.cumsum(split.value_lengths().to_numpy())])]


class _Encoding:
    """What workers need to encode; each builds its encoder once and keeps it for later tasks."""

    def __init__(self, settings: str) -> None:
        self.settings = settings

    @cached_property
    def encoder(self) -> TextEncoder:
        return TextEncoder(self.settings)


def write_token_files(documents: DataFrame, tokenizer_path: str, folder: str, end_id: int) -> DataFrame:
    """Write the ids of every row of ``documents`` (doc_id, text) to files in ``folder``, in ascending order of doc_id.

    Each document ends with ``end_id``. Null texts count as empty. Null ids come first; rows that share an
    id are sorted by a hash of their text. Returns the files in order: file, documents, tokens, start (the
    number of ids in all files before it). Without documents there are no files.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        settings = file.read()
    bits = max(end_id, *Tokenizer.from_str(settings).get_vocab().values()).bit_length()
    encoding = documents.sparkSession.sparkContext.broadcast(_Encoding(settings))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, writer = [], None
        for batch in (part for whole in batches for part in small_batches(whole, 1, 4 * SLICE)):
            ids, ends = encoding.value.encoder.encode(batch.column(1))
            for doc_id, start, end in zip(batch.column(0).to_pylist(), ends[:-1].tolist(), ends[1:].tolist()):
                if writer is None:
                    writer = TokenWriter(f"{folder}/{uuid.uuid4().hex}.ids", bits)
                    done.append(writer)
                writer.add(doc_id, np.append(ids[start:end], np.uint32(end_id)))
                if writer.starts[-1] >= FILE_IDS:
                    writer.close()
                    writer = None
        if writer is not None:
            writer.close()
        task = TaskContext.get().partitionId()
        rows = [(task, number, w.path, len(w.documents), w.starts[-1]) for number, w in enumerate(done)]
        types = [pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64()]
        columns = [pa.array(column, kind) for column, kind in zip(list(zip(*rows)) or [[]] * 5, types)]
        yield pa.RecordBatch.from_arrays(columns, names=["task", "number", "file", "documents", "tokens"])

    order = ["doc_id", F.xxhash64("text")]
    ordered = documents.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    # Written first, so that only files of finished tasks are known, and none is written twice.
    files = staged(ordered.mapInArrow(write, _FILES), "token-files").orderBy("task", "number").collect()
    rows, start = [], 0
    for row in files:
        rows.append((row["file"], row["documents"], row["tokens"], start))
        start += row["tokens"]
    return documents.sparkSession.createDataFrame(rows, "file string, documents bigint, tokens bigint, start bigint")


def read_token_files(files: DataFrame, with_ids: bool = False) -> DataFrame:
    """One row per document of the ``files`` (file, start), read from them alone.

    Returns doc_id, start (number of ids in all documents before it), n_tokens, ids_crc32 (of the ids as
    little-endian 32-bit integers) and, if asked for, the ids themselves.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(*(column.to_pylist() for column in batch.columns)):
                reader = TokenReader(path)
                checksums = reader.checksums()
                for at in range(0, len(reader.documents), 1000):
                    doc_ids = reader.documents[at : at + 1000]
                    starts = reader.starts[at : at + len(doc_ids) + 1]
                    sums = [next(checksums) for _ in doc_ids]
                    columns = [pa.array(doc_ids, pa.int64(), mask=doc_ids == NO_ID), pa.array(starts[:-1] + first), pa.array(np.diff(starts)), pa.array(sums, pa.int64())]
                    if with_ids:
                        columns.append(pa.array([reader.document(at + i).astype(np.int32) for i in range(len(doc_ids))], pa.list_(pa.int32())))
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"][: len(columns)])

    # One task for each file, as the few short rows would otherwise be read by one.
    spread = files.select("file", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids)
