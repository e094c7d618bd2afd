"""Identify languages with bit-sliced Bloom filters of character n-grams.

Every n-gram hashes to a few slots. A slot holds one bit per language, so the bitwise AND of an
n-gram's slots names all languages whose filter contains it. A text's hits are counted per language
and corrected for the filter's false positives; the largest count decides.

A language's filter holds the n-grams that are typical of it: those nearly as frequent there as in
any other language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.common import SLICE, row_slices, text_bytes, widened

UNKNOWN = "und"
N = 3
SLOTS = 1 << 20
HASHES = 2
TYPICAL = 0.5  # least part of an n-gram's highest frequency that makes it typical of another language
HELD_GRAMS = 1 << 21  # n-grams that a task holds before it counts them
LANGUAGE_GRAMS = 50_000  # most n-grams to keep for each language, by frequency: they fill a twentieth of its slots
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _text_grams(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of a text column: first row, rows, whether each row has a letter, n-grams as hashes, and their rows.

    Letters count in lower case; all between them counts as one space, as do both ends of a text.
    """
    _, offsets = text_bytes(texts)
    for start, end in row_slices(offsets, SLICE):
        rows = [f" {text or ''} ".lower() for text in texts[start:end].to_pylist()]
        points = np.frombuffer("".join(rows).encode("utf-32-le", "surrogatepass"), np.uint32)
        of = np.repeat(np.arange(end - start), [len(r) for r in rows])
        letter = _letters()[points]
        has_letter = np.bincount(of[letter], minlength=end - start) > 0
        keep = letter.copy()
        keep[1:] |= letter[:-1]  # the first of each run of other characters
        keep[np.flatnonzero(np.diff(of, prepend=-1))] = True
        points, of = np.where(letter, points, 32)[keep].astype(np.uint64), of[keep]
        size = max(0, len(points) - N + 1)
        grams = np.zeros(size, np.uint64)
        for i in range(N):
            grams += points[i : i + size] * _ODD[i]
        grams ^= grams >> np.uint64(29)
        grams *= _ODD[3]
        grams ^= grams >> np.uint64(32)
        inside = of[:size] == of[N - 1 :] if size else np.zeros(0, bool)
        yield start, end, has_letter, grams[inside], of[:size][inside]


class LanguageFilters(NamedTuple):
    """``slots`` holds the languages' bits, eight to a byte; ``false_hits`` the false positive rate of each language."""

    languages: list[str]
    slots: np.ndarray
    false_hits: np.ndarray
    share: np.ndarray


def _places(grams: np.ndarray) -> list[np.ndarray]:
    return [((grams >> np.uint64(20 * i)) % np.uint64(SLOTS)).astype(np.int64) for i in range(HASHES)]


def build_filters(counts: pd.DataFrame, languages: list[str], share: np.ndarray) -> LanguageFilters:
    """Filters from n-gram counts (lang, gram, n), where lang is a place in ``languages``."""
    slots = np.zeros((SLOTS, -(-len(languages) // 8)), np.uint8)
    often = counts["n"] / counts.groupby("lang")["n"].transform("sum")
    typical = counts[often >= TYPICAL * often.groupby(counts["gram"]).transform("max")]
    for i, grams in typical.groupby("lang")["gram"]:
        for at in _places(grams.to_numpy(np.int64).view(np.uint64)):
            slots[at, i // 8] |= np.uint8(1 << (i % 8))
    filled = np.array([np.count_nonzero(slots[:, i // 8] & (1 << (i % 8))) / SLOTS for i in range(len(languages))])
    return LanguageFilters(languages, slots, filled**HASHES, share)


def learn_languages(labelled: DataFrame) -> LanguageFilters:
    """Learn from all rows (text, lang); rows with a null in either are left out."""
    rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    found = sorted((r["lang"], r["count"]) for r in rows.groupBy("lang").count().collect())
    languages = [lang for lang, _ in found]
    if not languages:
        return LanguageFilters([], np.zeros((SLOTS, 1), np.uint8), np.zeros(0), np.zeros(0))
    place = F.create_map(*[F.lit(x) for i, lang in enumerate(languages) for x in (lang, i)])

    def counted(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        langs, grams = (np.concatenate(parts) for parts in zip(*held))
        order = np.argsort(langs, kind="stable")
        grams, ends = grams[order], np.cumsum(np.bincount(langs, minlength=len(languages)))
        for lang, own in enumerate(np.split(grams, ends[:-1])):
            values, n = np.unique(own, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), lang, np.int32)), pa.array(values.view(np.int64)), pa.array(n)], names=["lang", "gram", "n"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            langs = batch.column(1).to_numpy().astype(np.int32)
            for start, end, _, grams, of in _text_grams(batch.column(0)):
                held.append((langs[start:end][of], grams))
                size += len(grams)
                if size >= HELD_GRAMS:
                    yield from counted(held)
                    held, size = [], 0
        if held:
            yield from counted(held)

    numbered = rows.select("text", F.element_at(place, F.col("lang")).alias("lang"))
    counts = numbered.mapInArrow(count, "lang int, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    sizes = np.array([n for _, n in found], float)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    most = counts.withColumn("rank", rank).where(F.col("rank") <= LANGUAGE_GRAMS)
    return build_filters(most.select("lang", "gram", "n").toPandas(), languages, sizes / sizes.sum())


def _predict(filters: LanguageFilters, texts: pa.Array) -> tuple[list[str], list[float], list[float]]:
    languages, scores, explained = [], [], []
    n_languages = len(filters.languages)
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
    for start, end, has_letter, grams, of in _text_grams(texts):
        rows = end - start
        if not n_languages:
            languages += [UNKNOWN] * rows
            scores += [0.0] * rows
            explained += [0.0] * rows
            continue
        first, *others = _places(grams)
        masks = filters.slots[first]
        for at in others:
            masks = masks & filters.slots[at]
        # Counting equal mask bytes first makes the count per language a small product.
        hits = np.hstack([np.bincount(of * 256 + column, minlength=rows * 256).reshape(rows, 256) @ bits for column in masks.T])[:, :n_languages]
        total = np.bincount(of, minlength=rows)[:, None]
        hits = np.maximum(0.0, (hits - total * filters.false_hits) / (1 - filters.false_hits))
        known = hits.sum(axis=1)
        # A text without a known n-gram gets the most frequent language, with that language's share of a low score.
        best = np.where(known > 0, hits.argmax(axis=1), filters.share.argmax())
        score = np.where(known > 0, hits.max(axis=1) / np.maximum(known, 1e-9), 0.0)
        languages += [filters.languages[b] if ok else UNKNOWN for b, ok in zip(best.tolist(), has_letter.tolist())]
        scores += np.where(has_letter, score, 0.0).tolist()
        explained += np.where(has_letter, hits.max(axis=1) / np.maximum(1, total[:, 0]), 0.0).tolist()
    return languages, scores, explained


def identify_languages(documents: DataFrame, filters: LanguageFilters, *keep: str | Column) -> DataFrame:
    """``keep`` columns of each row of ``documents`` with lang_pred, score and explained (0 to 1) of its whole text.

    The score is the winner's part of all languages' hits, so related languages lower it. ``explained`` is the part of the
    text's n-grams that are typical of the winner; it is low for texts in a language that was not learnt. A text that is null or has no letter is
    ``und`` with score 0. One with letters but no known n-gram gets the most frequent language, with score 0.
    """
    learned = documents.sparkSession.sparkContext.broadcast(filters)
    rows = documents.select(F.struct(*keep).alias("row"), *([] if keep == ("*",) else ["text"]))

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Whole documents hold their text already, so it is not sent twice.
            texts = batch.column(1) if batch.num_columns > 1 else batch.column(0).field("text")
            languages, *parts = _predict(learned.value, texts)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(languages, pa.string()), *[pa.array(p, pa.float64()) for p in parts]], names=["row", "lang_pred", "score", "explained"])

    schema = widened(rows.drop("text").schema, "lang_pred string, score double, explained double")
    return rows.mapInArrow(predict, schema).select("row.*", "lang_pred", "score", "explained")
