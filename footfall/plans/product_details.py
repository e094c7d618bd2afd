"""Restoring categories and brands that re-exports emptied, from other events of the same product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.schema import EVENT_COLUMNS
from footfall.session import prepare_session, work_path
from footfall.sources.event_table import EventTable, stage_rows

DETAIL_COLUMNS = ["category_id", "category_code", "brand"]


def usual_details(events: DataFrame) -> DataFrame:
    """Per product, the value that most of its events have in each detail column (ties: the smallest; none: null).

    Equal combinations are counted first, so a product with a large share of all events moves as a few rows.
    """
    combinations = events.where("product_id IS NOT NULL").groupBy("product_id", *DETAIL_COLUMNS).agg(F.count("*").alias("n"))
    details = combinations.select("product_id").distinct()
    for column in DETAIL_COLUMNS:
        counted = combinations.where(F.col(column).isNotNull()).groupBy("product_id", column).agg(F.sum("n").alias("n"))
        # The smallest of (minus count, value) is the most frequent value, and the smaller one of a tie.
        usual = counted.groupBy("product_id").agg(F.min(F.struct(-F.col("n"), F.col(column))).alias("best"))
        details = details.join(usual.select("product_id", F.col(f"best.{column}").alias(f"usual_{column}")), "product_id", "left")
    return details


def restore_details(spark: SparkSession, table: EventTable) -> list[tuple[int, int]]:
    """Fill null details of stored events with their product's usual ones; return the rewritten partitions.

    Only partitions with a restored row are rewritten. They are staged first, so a run that fails earlier
    leaves the table as it was. Running it again changes nothing.
    """
    prepare_session(spark)
    folder = work_path(spark, "product-details")
    usual_details(table.read()).write.parquet(folder)
    details = spark.read.parquet(folder)
    gaps = [F.col(column).isNull() & F.col(f"usual_{column}").isNotNull() for column in DETAIL_COLUMNS]
    lacking = table.read().where(" OR ".join(f"{column} IS NULL" for column in DETAIL_COLUMNS))
    hit = lacking.join(details, "product_id").where(gaps[0] | gaps[1] | gaps[2]).select("year", "week").distinct()
    partitions = sorted((row["year"], row["week"]) for row in hit.collect())
    if partitions:
        filled = {column: F.coalesce(column, f"usual_{column}") for column in DETAIL_COLUMNS}
        restored = table.read_partitions(partitions).join(details, "product_id", "left").withColumns(filled)
        staged = stage_rows(spark, restored.select(*EVENT_COLUMNS), work_path(spark, "restored-events"), ordered=True)
        table.replace_partitions(staged, ordered=True)
    return partitions
