"""Zone tables stored as Parquet folders.

Writes are whole-table (overwrite), create-once, append-by-name, or
partition-wise (one partition per snapshot day).  A job never overwrites a
table that its own plan reads: Spark would delete the input before reading it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan a zone table; a declared schema fixes types of partition columns too."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table's rows and schema; rerunning leaves one copy."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions stay as stored."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def create_table_if_absent(df: DataFrame, path: str) -> None:
    """Create the table from ``df`` if it does not exist; otherwise do nothing."""
    df.write.mode("ignore").parquet(path)


def align_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Reorder and cast ``df``'s columns to ``schema`` by name; raise on missing or extra names."""
    have = set(df.columns)
    want = [f.name for f in schema.fields]
    missing = [n for n in want if n not in have]
    extra = [n for n in df.columns if n not in set(want)]
    if missing or extra:
        raise ValueError(f"column mismatch: missing {missing}, unexpected {extra}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def append_table(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Append every row of ``df``, matching columns by name and keeping duplicates."""
    existing = spark.read.parquet(path).schema
    align_by_name(df, existing).write.mode("append").parquet(path)


# ---------------------------------------------------------------- versioned tables
#
# A table that a job both reads and rewrites (a history merged batch by batch,
# a table maintained by a stream) is kept as numbered versions, one partition
# ``version=N`` each.  A new version is written with dynamic partition
# overwrite: Spark stages the files and moves the partition into place when
# the job commits, so readers only see complete versions, and writing version
# N again (a retried batch) replaces it instead of adding to it.

VERSION = "version"


def write_version(df: DataFrame, path: str, version: int) -> None:
    """Store ``df`` as version ``version`` of the table at ``path``."""
    overwrite_partitions(df.withColumn(VERSION, F.lit(int(version)).cast("long")), path, [VERSION])


def latest_version(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """Number of the newest committed version (below ``before`` if given), or None.

    Only partition values are read, not table rows.
    """
    try:
        versions = spark.read.parquet(path).select(VERSION)
    except AnalysisException:
        return None
    if before is not None:
        versions = versions.where(F.col(VERSION) < F.lit(before))
    return versions.agg(F.max(VERSION)).first()[0]


def read_version(spark: SparkSession, path: str, version: int, schema: T.StructType | None = None) -> DataFrame:
    """Rows of one version, without the version column; other versions are not even listed."""
    declared = None if schema is None else T.StructType([f for f in schema.fields if f.name != VERSION])
    return read_table(spark, f"{path}/{VERSION}={int(version)}", declared)


def read_latest(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of the newest version, or an empty table of ``schema`` when none is committed yet."""
    version = latest_version(spark, path)
    if version is None:
        return spark.createDataFrame([], schema)
    return read_version(spark, path, version, schema)
