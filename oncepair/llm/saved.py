"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from oncepair.session import run_folder


def saved(table: DataFrame, name: str) -> DataFrame:
    """Write a table under the session's checkpoint folder and read it back.

    It cuts the lineage, so that a lost executor costs no earlier stage, gives
    Spark the table's real size for planning, and lets later steps read only
    the columns they need.
    """
    spark = table.sparkSession
    path = run_folder(spark, name)
    table.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(table.schema).parquet(path)
