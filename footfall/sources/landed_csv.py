"""Reading landed CSV exports: a header line, then comma-separated lines, every field as text.

Columns bind by header name, whatever their order in a file. Spark's CSV
reader binds an explicit schema by position, so files are grouped by their
header layout and each group is read with a schema in its own order. Values stay exactly as
written (white space and case kept, quoted fields may hold commas and doubled quotes); an empty
field is null. ``source_file`` is the file's path relative to the landing root.

Finding the layouts reads the first line of each file; callers that know every file uses the standard layout can skip
it with ``uniform_layout=True`` (Spark still verifies each header).
"""

from __future__ import annotations

import csv
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from footfall.schema import CSV_COLUMNS, RAW_LINE_SCHEMA
from footfall.sources.files import qualified

_BOM = "﻿"


def _schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def _relative(path: Column, root: str) -> Column:
    """File path relative to the landing root; both are qualified Hadoop paths."""
    prefix = root.rstrip("/") + "/"
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)


def _first_line(spark: SparkSession, path: str) -> str:
    """The first line of a file, which may be compressed; nothing after it is read."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    file = jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(conf).open(file)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(file)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
    try:
        return (reader.readLine() or "").removeprefix(_BOM)
    finally:
        reader.close()


def header_layouts(spark: SparkSession, paths: list[str], options: dict[str, str]) -> dict[tuple[str, ...], list[str]]:
    """Distinct header layouts of the files and the files using each; empty files have none.

    A header may be quoted and may name further columns. A file whose first
    line does not name all nine event columns raises an error. One path per
    file reaches the driver, the same list Spark's file index already holds.
    """
    groups: dict[tuple[str, ...], list[str]] = {}
    listed = spark.read.options(**options).format("binaryFile").load(paths).where("length > 0").select("path")
    for row in listed.collect():
        names = next(csv.reader([_first_line(spark, row["path"])]), [])
        if any(names.count(c) != 1 for c in CSV_COLUMNS):
            raise ValueError(f"{row['path']}: first line is not a header naming the nine event columns")
        layout = tuple(n if n in CSV_COLUMNS else f"_other_{i}" for i, n in enumerate(names))
        groups.setdefault(layout, []).append(row["path"])
    return groups


def read_landed_csv(
    spark: SparkSession,
    root: str,
    files: list[str] | None = None,
    uniform_layout: bool = False,
) -> DataFrame:
    """Raw lines of landed CSV files: the nine event columns as text plus ``source_file``.

    ``root`` is the landing root; ``files`` are paths relative to it (default:
    every ``*.csv`` below it). One row per data line, repeated lines kept.
    """
    root = qualified(spark, root).rstrip("/")
    if files is None:
        paths = [root]
        options = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}
    else:
        paths = [posixpath.join(root, f) for f in files]
        options = {}
    if not paths:
        return spark.createDataFrame([], RAW_LINE_SCHEMA)
    if uniform_layout:
        layouts = {tuple(CSV_COLUMNS): paths}
    else:
        layouts = header_layouts(spark, paths, options)

    out = None
    for layout, group in layouts.items():
        df = (
            spark.read.options(**options)
            .schema(_schema(list(layout)))
            .option("header", "true")
            .option("enforceSchema", "false" if uniform_layout else "true")  # bound by the header read above
            .option("escape", '"')
            .csv(group)
            .select(*CSV_COLUMNS, _relative(F.col("_metadata.file_path"), root).alias("source_file"))
        )
        out = df if out is None else out.unionByName(df)
    return out if out is not None else spark.createDataFrame([], RAW_LINE_SCHEMA)
