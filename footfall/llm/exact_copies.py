"""Find texts that are the same but for white space, with compressed radix tries.

Every task reads its texts into a Patricia trie whose ends keep the smallest identifier and the
number of rows. So a text with any number of copies leaves a task once. The texts that are left are
dealt by length and content hash, and a second trie joins what the tasks found. A trie that
outgrows its memory gives up its largest subtree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.common import staged

TRIE_BYTES = 64 << 20
ROW_BYTES = 32 << 20  # rows that share a trie while copies are dropped
_SPACES = b" \t\n\x0b\x0c\r"
_END = -1  # key of the value at a node where a text ends; other keys are first bytes
_ROWS = "doc_id bigint, row_id bigint, sha256 string, n_bytes bigint, text binary, copies bigint"


def one_spaced(text: bytes) -> bytes:
    """The text with each run of ASCII white space replaced by one space."""
    words = text.split()
    if not words:
        return b" " if text else b""
    return b" " * (text[0] in _SPACES) + b" ".join(words) + b" " * (text[-1] in _SPACES)


def _shared(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class PatriciaTrie:
    """Byte strings in a compressed radix trie; each end keeps its smallest owner and a count.

    A node is a pair (label, branches). Branches map the first byte of a child's label to the child.
    """

    def __init__(self) -> None:
        self.top: dict = {}
        self.held: dict[int, int] = {}

    @property
    def size(self) -> int:
        return sum(self.held.values())

    def add(self, text: bytes, owner: tuple, copies: int = 1) -> None:
        branches, at = self.top, 0
        first = text[0] if text else _END
        while at < len(text):
            child = branches.get(text[at])
            if child is None:
                child = branches[text[at]] = (text[at:], {})
                self.held[first] = self.held.get(first, 0) + len(text) - at + 200
            elif not text.startswith(child[0], at):
                label, below = child
                keep = _shared(label, text[at : at + len(label)])
                child = branches[text[at]] = (label[:keep], {label[keep]: (label[keep:], below)})
            at += len(child[0])
            branches = child[1]
        smallest, count = branches.get(_END, (owner, 0))
        branches[_END] = (min(smallest, owner), count + copies)

    def take(self, first: int | None = None) -> Iterator[tuple[bytes, tuple, int]]:
        """Remove and return all texts, or only those below one first byte."""
        if first is None:
            top, self.top, self.held = self.top, {}, {}
        else:
            top = {first: self.top.pop(first)}
            del self.held[first]
        stack = [(b"", top)]
        while stack:
            prefix, branches = stack.pop()
            for key, child in branches.items():
                if key == _END:
                    yield prefix, *child
                else:
                    stack.append((prefix + child[0], child[1]))

    def largest(self) -> int:
        return max(self.held, key=self.held.get)


def _owner(doc_id: int | None, row_id: int) -> tuple:
    """Sorts by id, null last, then by row."""
    return (doc_id is None, doc_id or 0, row_id)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Batches of at most some MB, as the rows come."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[4] or b"") + 64
        if size > 8 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("row_id", pa.int64()), ("sha256", pa.string()), ("n_bytes", pa.int64()), ("text", pa.binary()), ("copies", pa.int64())]
)


def _text_row(text: bytes, owner: tuple, copies: int) -> tuple:
    return None if owner[0] else owner[1], owner[2], hashlib.sha256(text).hexdigest(), len(text), text, copies


def _read_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each row its digest, and for each different text of the task one row that carries it."""

    def rows() -> Iterator[tuple]:
        trie = PatriciaTrie()
        for batch in batches:
            for doc_id, row_id, text in zip(*(batch.column(i) for i in range(3))):
                text = one_spaced(text.as_buffer().to_pybytes() if text.is_valid else b"")
                doc_id, row_id = doc_id.as_py(), row_id.as_py()
                trie.add(text, _owner(doc_id, row_id))
                yield doc_id, row_id, hashlib.sha256(text).hexdigest(), len(text), None, 0
                while trie.size > TRIE_BYTES:
                    yield from (_text_row(*found) for found in trie.take(trie.largest()))
        yield from (_text_row(*found) for found in trie.take())

    return _batches(rows(), _SCHEMA)


def _join_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts sorted by length and hash; a trie is emptied only between two hashes, so no copy is missed."""

    def rows() -> Iterator[tuple]:
        trie, last = PatriciaTrie(), None
        for batch in batches:
            for row in zip(*(batch.column(i) for i in range(6))):
                doc_id, row_id, digest, n_bytes, text, copies = (x.as_py() for x in row)
                if digest != last and trie.size > TRIE_BYTES:
                    yield from (_text_row(*found) for found in trie.take())
                last = digest
                trie.add(text, _owner(doc_id, row_id), copies)
        yield from (_text_row(*found) for found in trie.take())

    return _batches(((*row[:4], None, row[5]) for row in rows()), _SCHEMA)


def mark_exact_copies(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text) with the row that stays for its text.

    Texts are equal when the same after each run of ASCII white space becomes one space; a null
    text counts as empty. The row with the smallest doc_id stays (null last; of repeated rows one).
    Returns doc_id, keep_id, group_size (rows with this text), kept and text_sha256 (of the
    normalised text).
    """
    rows = documents.select("doc_id", F.monotonically_increasing_id().alias("row_id"), "text")
    read = staged(rows.mapInArrow(_read_texts, _ROWS), "copies-read")
    dealt = read.where("text is not null").repartition("n_bytes", "sha256").sortWithinPartitions("n_bytes", "sha256")
    groups = dealt.mapInArrow(_join_texts, _ROWS).select(
        F.col("sha256").alias("of"), F.col("doc_id").alias("keep_id"), F.col("row_id").alias("keep_row"), F.col("copies").alias("group_size")
    )
    return (
        read.where("text is null")
        .select("doc_id", "row_id", "sha256")
        .join(groups, F.col("sha256") == F.col("of"))
        .select("doc_id", "keep_id", "group_size", (F.col("row_id") == F.col("keep_row")).alias("kept"), F.col("sha256").alias("text_sha256"))
    )


def _smallest_rows(doc_id: int, text: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Of rows (row, row_id, n_bytes, digest) with the same text, the one with the smallest id.

    ``doc_id`` and ``text`` are places in ``row``. Tries are built over some MB of rows at a time; the
    row that stays for the last digest goes on to the next trie. So rows sorted by digest give one row
    for each text, however many copies it has, and others at most one for each trie.
    """

    def smallest(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PatriciaTrie()
        for place, batch in enumerate(held):
            ids, texts = batch.column(0).field(doc_id).to_pylist(), batch.column(0).field(text)
            for i, (own, row_id, value) in enumerate(zip(ids, batch.column(1).to_pylist(), texts)):
                trie.add(one_spaced(value.as_buffer().to_pybytes() if value.is_valid else b""), (*_owner(own, row_id), place, i))
        stay: list[list[int]] = [[] for _ in held]
        for _, owner, _ in trie.take():
            stay[owner[3]].append(owner[4])
        return (batch.take(pa.array(sorted(rows), pa.int64())) for batch, rows in zip(held, stay) if rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            if sum(b.nbytes for b in held) > ROW_BYTES:
                last, rows, held = batch.column(3)[-1], smallest(held), []
                for found in rows:
                    goes_on = pc.equal(found.column(3), last)
                    held.append(found.filter(goes_on))
                    yield found.filter(pc.invert(goes_on))
                held = [b for b in held if b.num_rows]
        yield from smallest(held)

    return run


def drop_exact_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one row for each different text, all columns unchanged.

    It is the row that ``mark_exact_copies`` keeps. Rows move once, with their texts, after each task
    has dropped the copies it sees itself.
    """
    names = [name.lower() for name in documents.columns]
    keep = _smallest_rows(names.index("doc_id"), names.index("text"))
    normal = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ").cast("binary")
    rows = documents.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_id"), normal.alias("normal"))
    rows = rows.select("row", "row_id", F.length("normal").alias("n_bytes"), F.unhex(F.sha2("normal", 256)).alias("digest"))
    dealt = rows.mapInArrow(keep, rows.schema).repartition("n_bytes", "digest").sortWithinPartitions("n_bytes", "digest")
    return dealt.mapInArrow(keep, rows.schema).select("row.*")
