import os

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])  # for the Python workers

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, size string, of string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text[, lang[, source]]), with extra columns named like internal ones."""

    def build(rows):
        full = [(*row, *[None] * (4 - len(row)), 0, "a", "b", "c") for row in rows]
        return spark.createDataFrame(full, DOCUMENTS).repartition(3)

    return build
