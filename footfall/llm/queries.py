"""The text operators over a folder of tables, each as a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import (
    alignment,
    exact_copies,
    language,
    mixing,
    page_text,
    quality,
    resampling,
    secret_scan,
    subwords,
    token_files,
    vector_search,
    warc_bundles,
)
from footfall.llm.common import read_table, staged
from footfall.session import work_path

TOKENIZER = "word_bpe_49k.json"
ALIGNED = "byte_bpe_50k.json", "piece_bpe_32k.model"
END_ID = 2  # written after every document


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out() -> Column:
    """A third of the documents, by a checksum of the id, never used to learn."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, by position, with a digest of the certain finds."""
    found = secret_scan.scan_secrets(read_table(spark, folder, "documents"))
    digest = F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", "n_assign", "n_access", "n_hex", digest, "spans", "n_linked")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    found = page_text.extract_text(read_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from the documents that are not held out."""
    documents = read_table(spark, folder, "documents")
    filters = language.learn_languages(documents.where(~_held_out()))
    return language.identify_languages(documents, filters, "doc_id", _held_out().alias("held_out")).drop("explained")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of those that are not held out."""
    measured = staged(quality.with_statistics(read_table(spark, folder, "documents"), "doc_id", _held_out().alias("held_out")), "statistics")
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    model = quality.learn_quality(measured.where("not held_out").join(labels, "doc_id"))
    return measured.select("doc_id", "held_out", model.score().alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from its WARC record."""
    return warc_bundles.archive_pages(read_table(spark, folder, "pages")).drop("payload", "url")


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every document."""
    return exact_copies.mark_exact_copies(read_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's subword ids and of the text decoded from them."""
    return subwords.encode_documents(read_table(spark, folder, "documents"), _tokenizer(TOKENIZER), "doc_id", results=("n_tokens", "ids_sha256", "decoded_sha256"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of 1.5 times the corpus takes, sources weighing 5, 2 and 1 in turn."""
    return mixing.mix_report(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products for every hundredth vector."""
    return vector_search.top_k(read_table(spark, folder, "embeddings"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, number and checksum of every document's token ids, as read back from bit-packed files."""
    files = token_files.write_token_files(read_table(spark, folder, "documents"), _tokenizer(TOKENIZER), work_path(spark, "token-ids"), END_ID)
    return token_files.read_token_files(files)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary correspond in every document."""
    return alignment.align_tokens(read_table(spark, folder, "documents"), *map(_tokenizer, ALIGNED), "doc_id")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they look like the benchmark, with every document's score."""
    return resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), "doc_id")
