"""Weekly partitions rebuilt from the landed lines alone, and what differs from the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.conform import conform_lines
from footfall.operators.upsert import pick_winners, with_arrival
from footfall.schema import KEY_COLUMNS, PARTITION_COLUMNS, VALUE_COLUMNS
from footfall.session import prepare_session
from footfall.sources.event_table import stage_rows


def rebuild_partitions(
    spark: SparkSession, raw: DataFrame, files: DataFrame, folder: str, partition: tuple[int, int] | None = None
) -> DataFrame:
    """Write the partitions that the landed lines give on their own to the new folder ``folder``, in table layout.

    ``partition`` (year, week) rebuilds that one alone. The stored table is not touched; a rebuilt partition
    that is found to be right can be handed to ``EventTable.replace_partitions``. Returns the rebuilt rows.
    """
    prepare_session(spark)
    lines = conform_lines(raw)
    if partition is not None:
        lines = lines.where((F.col("year") == partition[0]) & (F.col("week") == partition[1]))
    return stage_rows(spark, pick_winners(with_arrival(lines, files)), folder)


def compare_partitions(rebuilt: DataFrame, stored: DataFrame) -> DataFrame:
    """Per (year, week): rows on each side, keys on one side only, and keys whose values agree or not.

    Both sides meet in one aggregation by key, where a key's smallest and largest values tell whether all of
    its rows agree (null equals null), so keys that are stored twice are compared as well.
    """
    def side(rows: DataFrame, is_rebuilt: int) -> DataFrame:
        values = F.struct(*VALUE_COLUMNS).alias("values")
        return rows.select(*PARTITION_COLUMNS, *KEY_COLUMNS, values, F.lit(is_rebuilt).alias("rebuilt"))

    keys = (
        side(rebuilt, 1).unionByName(side(stored, 0)).groupBy(*PARTITION_COLUMNS, *KEY_COLUMNS)
        .agg(
            F.sum("rebuilt").alias("rebuilt"), F.sum(1 - F.col("rebuilt")).alias("stored"),
            F.min("values").eqNullSafe(F.max("values")).alias("agree"),
        )
    )
    both = (F.col("rebuilt") > 0) & (F.col("stored") > 0)
    return keys.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("rebuilt").alias("rebuilt_rows"),
        F.sum("stored").alias("stored_rows"),
        F.count_if(F.col("stored") == 0).alias("only_rebuilt"),
        F.count_if(F.col("rebuilt") == 0).alias("only_stored"),
        F.count_if(both & F.col("agree")).alias("same"),
        F.count_if(both & ~F.col("agree")).alias("changed"),
    )
