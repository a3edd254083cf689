"""CSV payloads: Latin-1 text with a header row, read with a declared schema.

Fields with commas, quotes or line breaks are quoted, inner quotes doubled.
An empty unquoted field is NULL, a quoted empty field is the empty string,
and ``NaN`` is a NaN.  A field that does not parse to its declared type
becomes NULL and its row is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonelake.functions.dates import first_iso_date
from zonelake.sources.tables import overwrite_partitions, read_table

LATIN_1 = "ISO-8859-1"
# The parser reports an unquoted empty field as its null marker and a quoted
# one as the empty value.  A marker no text holds keeps the two apart: the
# first reads as NULL, the second as "".
NO_TEXT = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType, encoding: str = LATIN_1,
             line_breaks: bool = True) -> DataFrame:
    """Read every CSV file below ``path`` (a Spark-written payload is a folder of parts).

    A header whose names differ from the schema's, or stand in another order,
    is an error.  Payloads without quoted line breaks (``line_breaks`` off)
    are split, so that many tasks read one large file.
    """
    return (spark.read.schema(schema)
            .option("header", True).option("encoding", encoding).option("multiLine", line_breaks).option("enforceSchema", False)
            .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE")
            .option("nullValue", NO_TEXT).option("emptyValue", "").option("nanValue", "NaN")
            .option("recursiveFileLookup", True)
            .csv(path))


def write_csv(df: DataFrame, path: str, encoding: str = LATIN_1) -> None:
    """Write CSV the way :func:`read_csv` reads it back, values byte for byte (spaces kept)."""
    (df.write.mode("overwrite").option("header", True).option("encoding", encoding)
     .option("quote", '"').option("escape", '"').option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def file_snapshot_date() -> F.Column:
    """Snapshot date of the row's source file: the first ISO date in the file name, else in its folder."""
    parts = F.split(F.col("_metadata.file_path"), "/")
    return F.coalesce(first_iso_date(F.element_at(parts, -1)), first_iso_date(F.element_at(parts, -2)))


def read_dated_csv(spark: SparkSession, path: str, schema: T.StructType, encoding: str = LATIN_1,
                   line_breaks: bool = True) -> DataFrame:
    """Read CSV payloads and add ``snapshot_date`` from each file's name."""
    return read_csv(spark, path, schema, encoding, line_breaks).withColumn("snapshot_date", file_snapshot_date())


def land_csv(spark: SparkSession, path: str, schema: T.StructType, store: str, encoding: str = LATIN_1,
             line_breaks: bool = True) -> DataFrame:
    """Store CSV payloads as a snapshot table, one partition per day; re-landing a day replaces it.

    Returns the stored snapshot table, payload columns then ``snapshot_date``.
    """
    rows = read_dated_csv(spark, path, schema, encoding, line_breaks)
    overwrite_partitions(rows, store, ["snapshot_date"])
    full = T.StructType(list(schema.fields) + [T.StructField("snapshot_date", T.DateType())])
    return read_table(spark, store, full)
