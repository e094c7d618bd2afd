"""Draw the documents that look most like a target corpus: importance resampling over hashed word runs.

An untrained Regex Split of the tokenizers library cuts texts, in ASCII lower case, into words with
offsets. Windows over neighbouring offsets are the features: all runs of one or more words. A checksum
puts each feature into a bucket. A bucket's gain is the logarithm of how much more often the target
corpus has it than the documents do, and a document's weight is the mean gain of its features. Noise
that depends on the document's id alone turns the highest scores into a weighted sample without
replacement, the same in every run.

Each text is read once. Its buckets are written to the shared work folder, and gains, weights and ranks
come from there. Histograms have a fixed number of buckets, whatever the size of the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import PreTokenizedString, Regex
from tokenizers.pre_tokenizers import Split

from footfall.llm.common import SLICE, small_batches, staged, widened, with_positions

BUCKETS = 10_000
RUN_WORDS = 2  # features are runs of one to so many words
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"  # all of ASCII but digits and a-z
_SEPARATOR = re.compile(SEPARATORS.encode())


def _pieces(text: bytes) -> Iterator[bytes]:
    """A text in pieces of about a slice that end between words."""
    at = 0
    while at < len(text):
        gap = _SEPARATOR.search(text, at + SLICE)
        end = gap.start() if gap else len(text)
        yield text[at:end]
        at = end


def run_checksums(text: str, splitter: Split, longest: int = RUN_WORDS) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the CRC-32 of each run of 1 to ``longest`` words joined by one space."""
    count, found, before = 0, [np.zeros(0, np.uint32)], []
    for piece in _pieces(text.encode().lower()):  # bytes know only A-Z as capitals
        split = PreTokenizedString(piece.decode())
        splitter.pre_tokenize(split)
        words = [piece[start:end] for _, (start, end), _ in split.get_splits("original", "byte") if start < end]
        count += len(words)
        window = before + words
        sums = list(map(crc32, window))
        for run in range(longest):
            if run:  # add one word to every run
                sums = list(map(crc32, window[run:], map(crc32, repeat(b" "), sums)))
            found.append(np.array(sums[max(0, len(before) - run) :], np.uint32))
        before = window[len(window) - longest + 1 :] if len(window) >= longest else window
    return count, np.concatenate(found)


def _measured(texts: DataFrame, *keep: str | Column) -> DataFrame:
    """row (the ``keep`` columns), n_words, n_features and buckets (16-bit numbers) of each text."""
    rows = texts.select(F.struct(*keep).alias("row"), "text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Split(Regex(SEPARATORS + "+"), "removed")
        for batch in (part for whole in batches for part in small_batches(whole, 1)):
            words, features, buckets = [], [], []
            for text in batch.column(1).to_pylist():
                count, sums = run_checksums(text or "", splitter)
                words.append(count)
                features.append(len(sums))
                buckets.append((sums % BUCKETS).astype("<u2").tobytes())
            columns = [pa.array(words, pa.int64()), pa.array(features, pa.int64()), pa.array(buckets, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["row", "n_words", "n_features", "buckets"])

    return rows.mapInArrow(run, widened(rows.drop("text").schema, "n_words bigint, n_features bigint, buckets binary"))


def _histogram(measured: DataFrame) -> np.ndarray:
    """How many features of all rows fall into each bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for buckets in batch.column(0):
                total += np.bincount(np.frombuffer(buckets.as_buffer(), "<u2"), minlength=BUCKETS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["bucket", "n"])

    found = np.zeros(BUCKETS, np.int64)
    for row in measured.select("buckets").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        found[row["bucket"]] = row["n"]
    return found


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, 1000 times the logarithm of its share in the target over its share in the documents, rounded down."""
    shares = (target + 1.0) * (documents.sum() + float(BUCKETS)) / ((documents + 1.0) * (target.sum() + float(BUCKETS)))
    return np.floor(1000 * np.log(shares)).astype(np.int64)


def _weighted(measured: DataFrame, gains: np.ndarray) -> DataFrame:
    """Measured rows with ``weight``, the mean gain of their features rounded down, instead of their buckets."""
    shared = measured.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [int(shared.value[np.frombuffer(buckets.as_buffer(), "<u2")].sum()) for buckets in batch.column(3)]
            weights = [total // max(n, 1) for total, n in zip(sums, batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(weights, pa.int64())], names=["row", "n_words", "n_features", "weight"])

    return measured.mapInArrow(run, widened(measured.drop("buckets").schema, "weight bigint"))


def _noise(doc_id: Column, seed: int) -> Column:
    """1000 times a standard Gumbel value that depends on the seed and the id alone, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256), 1, 8)
    return F.floor(-1000 * F.log(-F.log((F.conv(digits, 16, 10).cast("bigint") + 0.5) / 4294967296.0)))


def resample(documents: DataFrame, target: DataFrame, *keep: str | Column, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """``keep`` columns of every row of ``documents`` (doc_id, text), with its score and whether it is drawn.

    Adds n_features, weight, score and rank: 1, 2, 3... for the drawn rows, best first, and null for the
    others. Of the rows with ``least_words`` words or more, ``percent`` % are drawn. Ties go to the smaller
    doc_id, null last; repeated rows count one by one. Texts that are null or hold no word have no
    features and weight 0. Words are runs of digits, letters a-z in either case and characters beyond
    ASCII. Without a text in ``target``, its buckets count as evenly filled. No documents give no rows.
    """
    measured = staged(_measured(documents, F.struct(*keep).alias("kept"), "doc_id"), "word-runs")
    gains = bucket_gains(_histogram(measured), _histogram(_measured(target)))
    scored = _weighted(measured, gains).withColumn("score", F.col("weight") + _noise(F.col("row.doc_id"), seed))
    enough = F.col("n_words") < least_words  # false sorts first
    order = [enough, F.desc("score"), F.asc_nulls_last("row.doc_id"), F.desc("weight"), F.desc("n_features")]
    placed = with_positions(scored, order)
    drawn = placed.where(~enough).count() * percent // 100
    rank = F.when(~enough & (F.col("position") <= drawn), F.col("position"))
    return placed.select("row.kept.*", "n_features", "weight", "score", rank.alias("rank"))
