"""The newest dated file of every landing dataset, tracked over a stream of file listings.

Each micro-batch merges its files into what the batch before it published and
writes the complete, small result (one row per dataset, however many files) as
a new table version numbered by its batch id, so replays are idempotent.
A checkpoint belongs to its table: a new one needs a new table as well.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from zonelake.operators.snapshots import latest_snapshots, snapshot_catalog
from zonelake.schemas import LANDING_FILES
from zonelake.sources.tables import read_latest, read_version, write_version

LATEST = T.StructType([T.StructField("dataset", T.StringType()), T.StructField("file_id", T.LongType()),
                       T.StructField("file_name", T.StringType()), T.StructField("snapshot_date", T.DateType())])


def listing_stream(spark: SparkSession, source: str, files_per_trigger: int = 1) -> DataFrame:
    """Landing listings (Parquet files of listing rows) read as a stream."""
    return spark.readStream.schema(LANDING_FILES).option("maxFilesPerTrigger", files_per_trigger).parquet(source)


def start_latest_snapshots(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    catalog = snapshot_catalog(listing_stream(spark, source, files_per_trigger)).select(*LATEST.fieldNames())

    def publish(batch: DataFrame, batch_id: int) -> None:
        try:
            batch = batch.unionByName(read_version(batch.sparkSession, table, batch_id - 1, LATEST))
        except AnalysisException:  # no dated file before this batch
            pass
        write_version(latest_snapshots(batch), table, batch_id)

    writer = catalog.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_latest_snapshots(spark: SparkSession, table: str) -> DataFrame:
    """The newest dated file per dataset seen so far (empty before the first dated file)."""
    return read_latest(spark, table, LATEST).select(*LATEST.fieldNames())
