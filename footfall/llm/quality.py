"""Score text quality with a sparse ensemble of rules over text statistics.

A small random forest proposes rules: each path from a root to a node is a conjunction of
comparisons. A logistic regression with lasso penalty gives most rules no weight. The rules that are
left become one Spark column expression over the statistics, which anyone can read and run.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.common import SLICE, row_slices, staged, text_bytes, widened, word_hashes

SAMPLE_ROWS = 20_000  # most labelled rows to learn from
TREES, DEPTH, PENALTY = 20, 3, 0.002

# Byte classes whose share of a text is a statistic.
CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digits": b"0123456789",
    "spaces": b" \t\r\x0b\x0c",
    "breaks": b"\n",
    "stops": b".,;:?'\"()-",
    "bars": b"|/\\_<>[]{}=+~^`",
    "marks": b"!#$%&*@",
    "beyond_ascii": bytes(range(128, 256)),
}
STATISTICS = [*CLASSES, "log_bytes", "word_bytes", "line_words", "marked_words", "capital_pairs", "repeated_words"]


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS per text; zeros for null and empty texts."""
    data, offsets = text_bytes(texts)
    kinds = np.zeros(256, np.uint8)
    for i, members in enumerate(CLASSES.values(), 1):
        kinds[list(members)] = i
    number = {name: i for i, name in enumerate(CLASSES, 1)}
    found = []
    for start, end in row_slices(offsets, SLICE):
        kind = kinds[data[offsets[start] : offsets[end]]]
        edges = offsets[start : end + 1] - offsets[start]

        def count(flags: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(flags)])[edges]).astype(float)

        size = np.diff(edges).astype(float)
        of_kind = {name: count(kind == i) for name, i in number.items()}
        blank = (kind == number["spaces"]) | (kind == number["breaks"])
        last = np.append(blank[1:], True)[: len(blank)]  # whether the next byte is white space
        last[edges[1:][size > 0] - 1] = True
        ends = ~blank & last
        capital = kind == number["upper"]
        starts, hashes = word_hashes(data[offsets[start] : offsets[end]])
        again = np.zeros(len(kind), bool)
        again[starts[1:][hashes[1:] == hashes[:-1]]] = True
        words = count(ends)
        some = np.maximum(size, 1)
        columns = [of_kind[name] / some for name in CLASSES]
        columns += [
            np.log1p(size),
            (size - of_kind["spaces"] - of_kind["breaks"]) / np.maximum(words, 1),
            words / (of_kind["breaks"] + 1),
            count(ends & ((kind == number["marks"]) | (kind == number["bars"]))) / np.maximum(words, 1),
            count(capital & np.append(capital[1:], False)[: len(capital)]) / some,
            count(again) / np.maximum(words, 1),
        ]
        found.append(np.stack(columns, axis=1))
    return np.concatenate(found) if found else np.zeros((0, len(STATISTICS)))


def with_statistics(documents: DataFrame, *keep: str | Column) -> DataFrame:
    """``keep`` columns of each row of ``documents`` with the STATISTICS of its whole text."""
    rows = documents.select(F.struct(*keep).alias("row"), "text")

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = text_statistics(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in values.T)], names=["row", *STATISTICS])

    schema = widened(rows.drop("text").schema, ", ".join(f"{name} double" for name in STATISTICS))
    return rows.mapInArrow(measure, schema).select("row.*", *STATISTICS)


class Rule(NamedTuple):
    """A conjunction of (statistic, whether at most, bound) and its weight."""

    tests: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def holds(self) -> Column:
        condition = F.lit(True)
        for name, at_most, bound in self.tests:
            condition &= (F.col(name) <= bound) if at_most else (F.col(name) > bound)
        return condition.cast("double")


def tree_rules(description: str) -> set[Rule]:
    """The path to each node of the trees in a forest's ``toDebugString``."""
    rules, path = set(), []
    for line in description.splitlines():
        test = re.match(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if line.strip().startswith("Tree"):
            path = []
        elif test:
            indent = len(test[1])
            path = [(at, t) for at, t in path if at < indent] + [(indent, (STATISTICS[int(test[2])], test[3] == "<=", float(test[4])))]
            rules.add(Rule(tuple(t for _, t in path)))
    return rules


class RuleModel(NamedTuple):
    rules: list[Rule]
    intercept: float

    def score(self) -> Column:
        """Probability of good quality, from the STATISTICS columns."""
        total = F.lit(self.intercept)
        for rule in self.rules:
            total += rule.holds() * F.lit(rule.weight)
        return 1 / (1 + F.exp(-total))


def learn_quality(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> RuleModel:
    """Fit on rows with STATISTICS and quality (0 or 1; others are left out), at most about ``sample_rows`` of them.

    With only one label, or none, the model has no rules and scores all texts by the label's share.
    """
    rows = labelled.where(F.col("quality").isin(0, 1)).select(F.col("quality").cast("double").alias("label"), *STATISTICS)
    size = rows.count()
    if size > sample_rows:
        rows = rows.where(F.pmod(F.xxhash64(*STATISTICS), F.lit(1 << 20)) < sample_rows / size * (1 << 20))
    rows = staged(rows, "quality-sample")
    good = rows.agg(F.avg("label")).first()[0]
    if good in (None, 0.0, 1.0):
        return RuleModel([], 0.0 if good is None else 4.0 * (2 * good - 1))
    features = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7, featureSubsetStrategy="onethird").fit(features)
    rules = sorted(tree_rules(forest.toDebugString))
    if not rules:
        return RuleModel([], float(np.log(good / (1 - good))))
    held = rows.select("label", array_to_vector(F.array(*[rule.holds() for rule in rules])).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=60, standardization=False).fit(held)
    weighted = [rule._replace(weight=float(w)) for rule, w in zip(rules, lasso.coefficients) if w]
    return RuleModel(weighted, float(lasso.intercept))
