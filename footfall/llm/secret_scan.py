"""Find credentials in texts, and link the parts of credentials that are spread over a text.

Certain finds are reported wherever they stand: an assignment to a secret's name (``assign``), a
cloud access identifier (``access``) and a long hexadecimal string (``hex``). Weaker candidates are
``user`` (an assigned account name), ``key`` (a long mixed string) and ``host`` (a service address).
They are reported only when the parts that complete them stand within ``SCOPE`` characters in the
same text: an account needs a secret, a key needs an identifier, and an address needs both.

Everything is built from Spark's own functions. Texts never leave the scan; only spans are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.common import staged

SCOPE = 200
MIN_ASSIGNED = 6

# Kinds in the order in which spans that start together are listed. The last group of `assign` is the value.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "user": r"""(?i:user_?name|user|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""",
    "key": r"(?<![A-Za-z0-9+/])(?=[a-z0-9+/]*+[A-Z])(?=[A-Z0-9+/]*+[a-z])(?=[A-Za-z+/]*+[0-9])[A-Za-z0-9+/]{32,}={0,2}",
    "host": r"(?i:https?|wss?|ftps?|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[A-Za-z0-9._~:@%-]+",
}
KINDS = list(PATTERNS)
BASE = ("assign", "access", "hex")
IDENTIFIERS = [KINDS.index(k) for k in ("access", "user")]
SECRETS = [KINDS.index(k) for k in ("assign", "hex", "key")]
_SPAN = "struct<start:bigint,kind:int,end:bigint>"


def _may_have(text: Column, kind: str) -> Column:
    """A cheap condition without which there is nothing of this kind to report."""
    if kind == "access":
        return text.contains("AKIA")
    if kind == "host":
        return text.contains("://")
    if kind == "key":  # reported only beside an identifier
        return text.contains("AKIA") | text.rlike(PATTERNS["user"])
    return F.lit(True)


def _spans(text: Column, kind: str) -> Column:
    """Leftmost matches that do not overlap, as (start, kind, end) in characters, end exclusive.

    Each match is taken with the text between it and the match before. ``\\G`` ties every search to
    the end of the last match, so a text is read once. Summed lengths give the positions.
    """
    pattern = PATTERNS[kind]
    walk = F.lit(rf"\G([\s\S]*?)({pattern})")
    parts = [F.regexp_extract_all(text, walk, F.lit(group)) for group in (1, 2)]
    checked = kind == "assign"
    if checked:
        parts.append(F.regexp_extract_all(text, walk, F.lit(3)))
    steps = F.zip_with(parts[0], parts[1], lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("size")))
    steps = F.zip_with(
        steps,
        parts[2] if checked else parts[1],
        lambda step, value: F.struct(
            step["gap"].alias("gap"), step["size"].alias("size"), (F.length(value) >= (MIN_ASSIGNED if checked else 0)).alias("holds")
        ),
    )
    none = F.array().cast(f"array<{_SPAN}>")

    def advance(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        end = start + step["size"]
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        found = F.when(step["holds"], F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    walked = F.aggregate(steps, F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("found")), advance, lambda state: state["found"])
    return F.when(_may_have(text, kind) & text.rlike(pattern), walked).otherwise(none)


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def _linked(found: DataFrame) -> DataFrame:
    """Weak spans completed by other parts nearby: one row per text with its list ``linked``.

    The interval join meets in cells of SCOPE characters, so no group can outgrow what fits a cell.
    """
    parts = (
        found.where(F.size("weak") > 0)
        .select("doc_id", "text_hash", F.explode(F.concat("base", "weak")).alias("span"))
        .select("doc_id", "text_hash", "span.*")
        .distinct()
    )
    cell = F.floor(F.col("start") / SCOPE)
    near = parts.select(
        "doc_id",
        "text_hash",
        F.col("start").alias("near_start"),
        F.col("end").alias("near_end"),
        F.col("kind").isin(IDENTIFIERS).alias("identifies"),
        F.col("kind").isin(SECRETS).alias("hides"),
        F.explode(F.sequence(cell, F.floor((F.col("end") - 1) / SCOPE))).alias("cell"),
    )
    weak = parts.where(F.col("kind") >= len(BASE)).withColumn(
        "cell", F.explode(F.sequence(F.floor((F.col("start") - SCOPE - 1) / SCOPE), F.floor((F.col("end") + SCOPE) / SCOPE)))
    )
    left, right = weak.alias("weak"), near.alias("near")
    apart = F.greatest(F.col("near_start") - F.col("end"), F.col("start") - F.col("near_end"))
    kind = F.col("kind")
    return (
        left.join(
            right,
            F.col("weak.doc_id").eqNullSafe(F.col("near.doc_id"))
            & (F.col("weak.text_hash") == F.col("near.text_hash"))
            & (F.col("weak.cell") == F.col("near.cell"))
            & apart.between(0, SCOPE),
        )
        .groupBy("weak.doc_id", "weak.text_hash", "start", "kind", "end")
        .agg(F.max("identifies").alias("identifies"), F.max("hides").alias("hides"))
        .where(
            F.when(kind == KINDS.index("user"), F.col("hides"))
            .when(kind == KINDS.index("key"), F.col("identifies"))
            .otherwise(F.col("identifies") & F.col("hides"))
        )
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_list(F.struct("start", "kind", "end")).alias("linked"))
    )


def scan_secrets(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text) with the credentials found in the whole text.

    Returns doc_id; n_assign, n_access, n_hex and n_linked (counts); base_spans and spans, written
    ``kind:start:end`` in order of start and joined by commas. A null text counts as empty and has
    no spans. Repeated rows each get a row; rows of one doc_id with other texts keep apart.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = staged(
        documents.select(
            "doc_id",
            F.xxhash64(text, F.length(text)).alias("text_hash"),
            F.concat(*[_spans(text, k) for k in BASE]).alias("base"),
            F.concat(*[_spans(text, k) for k in KINDS if k not in BASE]).alias("weak"),
        ),
        "secret-spans",
    )
    links = _linked(found).withColumnsRenamed({"doc_id": "link_id", "text_hash": "link_hash"})
    same = F.col("doc_id").eqNullSafe(F.col("link_id")) & (F.col("text_hash") == F.col("link_hash"))
    linked = F.coalesce("linked", F.array().cast(f"array<{_SPAN}>"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("bigint").alias(f"n_{kind}")

    return found.join(links, same, "left").select(
        "doc_id",
        *[count(k) for k in BASE],
        F.size(linked).cast("bigint").alias("n_linked"),
        _listed(F.sort_array("base")).alias("base_spans"),
        _listed(F.sort_array(F.concat("base", linked))).alias("spans"),
    )
