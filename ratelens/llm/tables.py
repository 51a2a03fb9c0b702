"""Reading the text tables and keeping intermediate tables in shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelens.catalog import table
from ratelens.session import work_folder

__all__ = ["stored", "table"]


def stored(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet below the shared work folder and read back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation, and later
    joins see plain scans, whose skewed partitions adaptive execution can split.
    """
    path = work_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
