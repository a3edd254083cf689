"""Relational databases over JDBC: parallel range scans and whole-table replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession, url: str, table: str, partition_column: str | None = None,
    lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int = 8, **options,
) -> DataFrame:
    """Scan a whole database table, split into ``num_partitions`` ranges of a numeric column.

    Without bounds they are read first with one small ``min``/``max`` query.
    Spark's ranges are open-ended at both ends, so rows outside the bounds
    and NULL keys are still read exactly once.
    """
    reader = spark.read.format("jdbc").option("url", url).options(**options)
    if partition_column is None:
        return reader.option("dbtable", table).load()
    if lower_bound is None or upper_bound is None:
        bounds = (spark.read.format("jdbc").option("url", url).options(**options)
                  .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                                   f"FROM {table}").load().first())
        lower_bound, upper_bound = bounds[0], bounds[1]
        if lower_bound is None:
            return reader.option("dbtable", table).load()
    return (reader.option("dbtable", table).option("partitionColumn", partition_column)
            .option("lowerBound", int(lower_bound)).option("upperBound", int(upper_bound) + 1)
            .option("numPartitions", num_partitions).load())


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite", **options) -> None:
    """Replace (or append to) a database table; ``truncate`` keeps the table definition when allowed."""
    df.write.format("jdbc").option("url", url).option("dbtable", table).options(**options).mode(mode).save()
