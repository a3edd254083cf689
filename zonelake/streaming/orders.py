"""Trusted order lines maintained from a stream of landed order batches.

The stream's ``foreachBatch`` sink keeps the trusted state as a compacted
base, in buckets of ZIP keys, plus one delta per micro-batch.  Copies of a
line share their postal code, so they meet in one bucket:

* every micro-batch writes only its own accepted lines, as they come, as the
  partition ``batch=<id>`` of the deltas (dynamic partition overwrite, so a
  replayed batch replaces its delta instead of adding to it);
* small deltas are merged into the base once there are ``compact_every`` of
  them, and as many as the base was made of, so a line is rewritten a few times
  at most; buckets without any keep their files (see :mod:`zonelake.sources.buckets`).
  Large deltas read as well as the base and stay; they are looked at again
  when there are twice as many, not with every later batch;
* readers merge the base with the deltas after it, keeping each group's
  smallest row id, the same rule a batch job applies.

A restarted query that replays its last batch rebuilds exactly the same files:
the final table is exactly-once.  The merged state keeps ``customer_name``
because it is part of the duplicate rule; :func:`trusted_orders` drops it.

The per-ZIP summary lies in the same buckets, beside the few columns of each
line that it needs.  It is brought up to date whenever the number of batches
has doubled, and readers add the ZIPs of the batches since then.  So each
line is summed up a few times, not again with every later batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from zonelake.functions.digests import row_digest
from zonelake.functions.postcodes import zip5
from zonelake.plans.reports import zip_sales_summary
from zonelake.plans.trusted import CLEAN_ORDER_COLUMNS, US
from zonelake.schemas import STORE_ORDERS, with_snapshot_date
from zonelake.sources.buckets import BucketedTable, bucket_of
from zonelake.sources.tables import overwrite_partitions, read_table

BODY = [f.name for f in STORE_ORDERS.fields if f.name != "row_id"]
# Merged state: one row per duplicate group, customer name kept because it is part of the group.
STATE = STORE_ORDERS
DELTA = T.StructType(list(STATE.fields) + [T.StructField("bucket", T.IntegerType()), T.StructField("batch", T.LongType())])
#: Parts of the state by ZIP key; fixed for the life of a table.
BUCKETS = 64
#: Deltas with more lines than this, on average, are not merged into the base.
LARGE_DELTA = 1_000_000
SUMMARY = T.StructType([
    T.StructField("zipcode", T.StringType()), T.StructField("lines", T.LongType()),
    T.StructField("orders", T.LongType()), T.StructField("customers", T.LongType()),
    T.StructField("total_sales", T.DoubleType()), T.StructField("total_quantity", T.LongType())])
# What the summary needs of an accepted line; ``line`` tells lines apart that are no duplicates.
SUMMED = "line binary, zipcode string, order_id string, customer_id string, sales double, quantity bigint"


def accepted_lines(batch: DataFrame) -> DataFrame:
    """The batch's lines that pass the row rules, copies included."""
    return batch.where((F.col("country_region") == F.lit(US)) & F.col("postal_code").isNotNull()
                       & F.col("sub_region").isNotNull()).select("row_id", *BODY)


def merge_groups(state: DataFrame | None, groups: DataFrame) -> DataFrame:
    """Union with the stored groups and keep each group's smallest row id, whatever arrived first.

    Copies are rare: grouping before the shuffle as well would only fill memory with whole lines.
    """
    rows = groups if state is None else state.unionByName(groups)
    together = rows.repartition("order_id", "product_id")
    return together.groupBy(*BODY).agg(F.min("row_id").alias("row_id")).select("row_id", *BODY)


def trusted_orders(state: DataFrame) -> DataFrame:
    """The published trusted table from the merged state."""
    return state.withColumnRenamed("postal_code", "zipcode").select(*CLEAN_ORDER_COLUMNS)


def _deltas(state_path: str) -> str:
    return f"{state_path}/deltas"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def _base(state_path: str) -> BucketedTable:
    return BucketedTable(f"{state_path}/base", _ddl(STATE))


def _summary(summary_path: str) -> BucketedTable:
    return BucketedTable(summary_path, _ddl(SUMMARY))


def _batches(spark: SparkSession, path: str, schema: T.StructType | str, after: int, upto: int | None) -> DataFrame:
    """What is stored of the batches after one and, if given, up to another."""
    try:
        stored = spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    stored = stored.where(F.col("batch") > F.lit(after))
    return stored if upto is None else stored.where(F.col("batch") <= F.lit(upto))


def _deltas_between(spark: SparkSession, state_path: str, after: int, upto: int | None) -> DataFrame:
    return _batches(spark, _deltas(state_path), DELTA, after, upto)


def _stored_delta(spark: SparkSession, state_path: str, batch_id: int) -> DataFrame:
    """One batch's accepted lines as stored; other batches are not even listed."""
    schema = T.StructType([f for f in DELTA.fields if f.name != "batch"])
    try:
        return read_table(spark, f"{_deltas(state_path)}/batch={batch_id}", schema)
    except AnalysisException:  # it had none
        return spark.createDataFrame([], schema)


def _summed_between(spark: SparkSession, summary_path: str, after: int, upto: int | None) -> DataFrame:
    return _batches(spark, f"{summary_path}/lines", f"{SUMMED}, bucket int, batch bigint", after, upto)


def _touched(deltas: DataFrame) -> list[int]:
    return [r.bucket for r in deltas.select("bucket").distinct().collect()]


def merged_state(spark: SparkSession, state_path: str, upto: int | None = None, buckets: list[int] | None = None) -> DataFrame:
    """The state after batch ``upto`` (default: everything stored), of all buckets or some: the base merged with later deltas."""
    base, limit = _base(state_path), None if upto is None else upto + 1
    compacted = max(base.newest(spark, limit).values(), default=-1)
    deltas = _deltas_between(spark, state_path, compacted, upto)
    if buckets is not None:
        deltas = deltas.where(F.col("bucket").isin(*buckets))
    return merge_groups(base.read(spark, limit, buckets).drop("bucket"), deltas.drop("batch", "bucket"))


def _fresh_summary(spark: SparkSession, summary_path: str, upto: int | None, buckets: list[int]) -> DataFrame:
    """The summary of some buckets from all stored lines, each duplicate group counted once.

    The lines of an order are brought together first, so that its ZIP and customer are passed on once, not with every line.
    """
    lines = _summed_between(spark, summary_path, -1, upto).where(F.col("bucket").isin(buckets)).drop("bucket", "batch")
    return zip_sales_summary(lines.repartition("zipcode", "order_id").distinct())


class TrustedOrdersSink:
    """``foreachBatch`` function maintaining the trusted state (and optionally the ZIP summary)."""

    def __init__(self, state_path: str, summary_path: str | None = None, compact_every: int = 8):
        self.state_path = state_path
        self.summary_path = summary_path
        self.compact_every = compact_every
        # Batches of the last compaction and summary; a restarted query looks them up once.
        self._compacted: int | None = None
        self._summarized: int | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        lines = accepted_lines(batch).withColumns(
            {"batch": F.lit(int(batch_id)).cast("long"), "bucket": bucket_of(zip5("postal_code"), BUCKETS)})
        overwrite_partitions(lines, _deltas(self.state_path), ["batch"])
        self._compact(batch.sparkSession, batch_id)
        if self.summary_path is not None:
            # From the stored lines: the landed files are read once, and ZIP keys made once.
            stored = _stored_delta(batch.sparkSession, self.state_path, batch_id)
            summed = stored.select(row_digest(stored, BODY).alias("line"), F.col("postal_code").alias("zipcode"), "order_id",
                                   "customer_id", "sales", "quantity", "bucket", F.lit(int(batch_id)).cast("long").alias("batch"))
            overwrite_partitions(summed, f"{self.summary_path}/lines", ["batch"])
            self._summarize(batch.sparkSession, batch_id)

    def _compact(self, spark: SparkSession, batch_id: int) -> None:
        if self._compacted is None:
            self._compacted = max(_base(self.state_path).newest(spark, batch_id + 1).values(), default=-1)
        waiting = batch_id - self._compacted
        enough = max(self.compact_every, self._compacted + 1)
        while enough < waiting:  # those deltas were too large to be merged
            enough *= 2
        if waiting < enough:
            return
        deltas = _deltas_between(spark, self.state_path, self._compacted, batch_id)
        lines = {r["bucket"]: r["count"] for r in deltas.groupBy("bucket").count().collect()}
        if sum(lines.values()) > waiting * LARGE_DELTA:
            return
        touched = list(lines)
        merged = merged_state(spark, self.state_path, batch_id, touched)
        _base(self.state_path).write(merged.withColumn("bucket", bucket_of(zip5("postal_code"), BUCKETS)), batch_id, touched)
        self._compacted = batch_id

    def _summarize(self, spark: SparkSession, batch_id: int) -> None:
        summary = _summary(self.summary_path)
        if self._summarized is None:
            self._summarized = max(summary.newest(spark, batch_id).values(), default=-1)
        if batch_id - self._summarized < self._summarized + 1:
            return
        touched = _touched(_summed_between(spark, self.summary_path, self._summarized, batch_id))
        fresh = _fresh_summary(spark, self.summary_path, batch_id, touched)
        summary.write(fresh.withColumn("bucket", bucket_of("zipcode", BUCKETS)), batch_id, touched)
        self._summarized = batch_id


def order_batches(spark: SparkSession, source: str, files_per_trigger: int = 1) -> DataFrame:
    """Landed order batches (Parquet, partitioned by ``snapshot_date``) read as a stream."""
    return (spark.readStream.schema(with_snapshot_date(STORE_ORDERS))
            .option("maxFilesPerTrigger", files_per_trigger).parquet(source))


def start_trusted_orders(
    spark: SparkSession, source: str, state_path: str, checkpoint: str, summary_path: str | None = None,
    files_per_trigger: int = 1, available_now: bool = True, compact_every: int = 8,
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it processes what has landed and stops."""
    writer = (order_batches(spark, source, files_per_trigger).writeStream
              .foreachBatch(TrustedOrdersSink(state_path, summary_path, compact_every))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_trusted_orders(spark: SparkSession, state_path: str) -> DataFrame:
    """The current trusted orders table (empty before any line is accepted)."""
    return trusted_orders(merged_state(spark, state_path))


def read_zip_summary(spark: SparkSession, summary_path: str) -> DataFrame:
    """The current per-ZIP summary (empty before any line is accepted)."""
    summary = _summary(summary_path)
    summarized = max(summary.newest(spark).values(), default=-1)
    touched = _touched(_summed_between(spark, summary_path, summarized, None))
    stored = summary.read(spark).where(~F.col("bucket").isin(touched)).select(*SUMMARY.fieldNames())
    return stored.unionByName(_fresh_summary(spark, summary_path, None, touched)) if touched else stored
