"""Tables kept in buckets: an update rewrites only the buckets that it touches.

Each write has a number, and a bucket's rows are those of the last committed
write that touched it.  A write first stores its buckets and then the list of
them; only the list makes it count.  A write that stopped midway leaves readers
with the state before it, and doing it again replaces what it left.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.sources.tables import overwrite_partitions

#: Listed with every write, so that one that touches no bucket counts as well.
NO_BUCKET = -1


def bucket_of(key: Column | str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


@dataclass(frozen=True)
class BucketedTable:
    """A table below ``path`` with the given columns (DDL), besides ``bucket``."""

    path: str
    columns: str

    def newest(self, spark: SparkSession, before: int | None = None) -> dict[int, int]:
        """The number of the last write to each bucket, of all writes or those before a number."""
        try:
            touched = spark.read.schema("bucket int, write long").parquet(f"{self.path}/touched")
        except AnalysisException:
            return {}
        if before is not None:
            touched = touched.where(F.col("write") < before)
        return {r.bucket: r.write for r in touched.groupBy("bucket").agg(F.max("write").alias("write")).collect()}

    def read(self, spark: SparkSession, before: int | None = None, buckets: Iterable[int] | None = None) -> DataFrame:
        """Current rows, or those before a write; only the files of the wanted buckets are read."""
        wanted = None if buckets is None else set(buckets)
        by_write: dict[int, list[int]] = {}
        for bucket, write in self.newest(spark, before).items():
            if bucket != NO_BUCKET and (wanted is None or bucket in wanted):
                by_write.setdefault(write, []).append(bucket)
        if not by_write:
            return spark.createDataFrame([], f"{self.columns}, bucket int")
        current = reduce(Column.__or__, [(F.col("write") == write) & F.col("bucket").isin(own) for write, own in by_write.items()])
        try:
            rows = spark.read.schema(f"{self.columns}, write long, bucket int").parquet(f"{self.path}/rows")
        except AnalysisException:  # every bucket was left empty so far
            return spark.createDataFrame([], f"{self.columns}, bucket int")
        return rows.where(current).drop("write")

    def write(self, rows: DataFrame, number: int, buckets: Iterable[int]) -> None:
        """Replace the given buckets by ``rows`` (with their ``bucket``); buckets without rows become empty."""
        numbered = rows.withColumn("write", F.lit(number).cast("long")).hint("rebalance", "bucket")
        overwrite_partitions(numbered, f"{self.path}/rows", ["write", "bucket"])
        listed = rows.sparkSession.createDataFrame([(b, number) for b in {NO_BUCKET, *buckets}], "bucket int, write long")
        overwrite_partitions(listed.coalesce(1), f"{self.path}/touched", ["write"])
