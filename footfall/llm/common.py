"""Helpers the text operators share: staged tables and slices of Arrow text columns."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.session import prepare_session, work_path

SLICE = 1 << 20  # bytes of text to work on at once


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return prepare_session(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write a result that several later steps read to the shared work folder, and read it back.

    The files outlive any executor, so a lost one never repeats the work before them.
    """
    path = work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def widened(schema: StructType, columns: str) -> StructType:
    """A schema with further columns, given as in ``name type, ...``."""
    return StructType([*schema.fields, *StructType.fromDDL(columns).fields])


def with_positions(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with ``position``, from 1 in the given order over the whole table.

    Tasks sort a range each and number their own rows. The few totals of the ranges then shift them.
    """
    numbered = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    numbered = staged(numbered, "in-order")  # the number's high bits name the range, so it must not be worked out again
    task = F.shiftright("at", 33)
    sizes = sorted((r["task"], r["count"]) for r in numbered.groupBy(task.alias("task")).count().collect())
    starts, before = [], 0
    for number, size in sizes:
        starts.append((number, before))
        before += size
    shifts = rows.sparkSession.createDataFrame(starts, "task bigint, shift bigint")
    placed = numbered.join(F.broadcast(shifts), task == F.col("task"))  # one row for each task
    return placed.withColumn("position", F.col("shift") + F.col("at").bitwiseAND((1 << 33) - 1) + 1).drop("at", "task", "shift")


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and its n + 1 offsets; null texts are empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None and buffers[2].size else np.zeros(0, np.uint8)
    return data, offsets


def row_slices(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes each; a longer text has a range of its own."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        end = min(max(end, start + 1), rows)
        yield start, end
        start = end


def small_batches(batch: pa.RecordBatch, text: int, limit: int = SLICE) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``limit`` bytes of text each in column number ``text``, to keep results small."""
    _, offsets = text_bytes(batch.column(text))
    for start, end in row_slices(offsets, limit):
        yield batch.slice(start, end - start)


class Recent(dict):
    """Values of words seen lately. When ``trim`` finds more than ``limit``, those not asked for since the last time go."""

    def __init__(self, limit: int) -> None:
        super().__init__()
        self.limit, self.older = limit, {}

    def trim(self) -> None:
        if len(self) > self.limit:
            self.older = dict(self)
            self.clear()

    def unknown(self, words: Iterable[str]) -> list[str]:
        """Those of some different words that have no value yet."""
        new = []
        for word in words:
            if word not in self:
                if word in self.older:
                    self[word] = self.older[word]
                else:
                    new.append(word)
        return new


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    base = 0x9E3779B97F4A7C15
    powers = np.ones((2, SLICE + 1), np.uint64)
    powers[:, 1:] = np.array([[base], [pow(base, -1, 1 << 64)]], np.uint64)
    return tuple(np.cumprod(powers, axis=1, dtype=np.uint64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True


def _long_word(word: np.ndarray) -> np.ndarray:
    """Hash of a word longer than a slice, slice by slice."""
    powers, _ = _powers()
    whole = np.zeros(1, np.uint64)
    for i in range(0, len(word), SLICE):
        part = _LOWER[word[i : i + SLICE]].astype(np.uint64) + np.uint64(1)
        whole = mixed(whole + (part * powers[: len(part)]).sum(dtype=np.uint64))
    return whole


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and 64-bit hash of every word of some UTF-8 bytes; ASCII white space parts words, A-Z count as a-z.

    A word's hash is a sum of its bytes times powers of a base. Running sums give it for all words at once.
    """
    powers, inverses = _powers()
    starts, hashes, at = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    while at < len(data):
        piece = data[at : at + SLICE]
        if at + len(piece) < len(data):  # end between words
            blanks = np.flatnonzero(_BLANK[piece])
            if not len(blanks):
                end = at + len(piece)
                while end < len(data) and not _BLANK[data[end]]:
                    end += 1
                starts.append(np.array([at]))
                hashes.append(_long_word(data[at:end]))
                at = end
                continue
            piece = piece[: blanks[-1] + 1]
        turns = np.diff(np.concatenate([[True], _BLANK[piece], [True]]).astype(np.int8))
        begin, end = np.flatnonzero(turns == -1), np.flatnonzero(turns == 1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((_LOWER[piece].astype(np.uint64) + np.uint64(1)) * powers[: len(piece)], out=sums[1:])
        starts.append(begin + at)
        hashes.append(mixed((sums[end] - sums[begin]) * inverses[begin]))
        at += len(piece)
    return np.concatenate(starts), np.concatenate(hashes)
