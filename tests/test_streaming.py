import datetime as dt
import os

from zonelake.plans.reports import zip_sales_summary
from zonelake.plans.trusted import clean_orders
from zonelake.schemas import STORE_ORDERS, with_snapshot_date
from zonelake.streaming import orders
from zonelake.streaming.landing import read_latest_snapshots, start_latest_snapshots
from zonelake.streaming.orders import read_trusted_orders, read_zip_summary, start_trusted_orders
from zonelake.operators.snapshots import latest_snapshots, snapshot_catalog
from tests.helpers import assert_same_rows, rows

US = "United States of America"


def _line(row_id, order, customer, zipcode, day, country=US, sub="East", sales=1.0):
    # Made-up order lines for the test.
    values = {f.name: None for f in STORE_ORDERS.fields}
    values.update(row_id=row_id, order_id=order, order_date="1/2/2024", customer_id=customer,
                  customer_name=customer.lower(), country_region=country, postal_code=zipcode, sub_region=sub,
                  category="Tech", sales=sales, quantity=1)
    return tuple(values.values()) + (day,)


def test_stream_with_restart_equals_batch(spark, scratch):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    batches = {
        d1: [_line(10, "o1", "c1", "2134", d1), _line(11, "o2", "c2", "02134", d1), _line(12, "o3", "c1", None, d1),
             _line(13, "o4", "c3", "99", d1, country="Canada"), _line(14, "o5", "c4", "1", d1, sales=float("nan"))],
        # The copy with a smaller row id arrives later and must win; a whole-row repeat counts once.
        d2: [_line(5, "o1", "c1", "2134", d2), _line(20, "o6", "c5", "2134", d2), _line(20, "o6", "c5", "2134", d2),
             _line(21, "o7", "c6", "", d2, sub=None)],
    }
    schema = with_snapshot_date(STORE_ORDERS)
    source, state, summary = (os.path.join(scratch, p) for p in ("landing", "state", "summary"))
    checkpoint = os.path.join(scratch, "checkpoint")
    for day, lines in batches.items():
        spark.createDataFrame(lines, schema).write.mode("append").partitionBy("snapshot_date").parquet(source)
        start_trusted_orders(spark, source, state, checkpoint, summary).awaitTermination()
    everything = spark.createDataFrame([r for b in batches.values() for r in b], schema)
    assert_same_rows(rows(read_trusted_orders(spark, state)), rows(clean_orders(everything)))
    assert_same_rows(rows(read_zip_summary(spark, summary)), rows(zip_sales_summary(clean_orders(everything))))
    # Running again with nothing new changes nothing.
    start_trusted_orders(spark, source, state, checkpoint, summary).awaitTermination()
    assert_same_rows(rows(read_trusted_orders(spark, state)), rows(clean_orders(everything)))


def test_latest_snapshot_stream(spark, scratch):
    listing = [(1, "a", "2024-01-02_a", None, None), (2, "a", "2024-01-01_a", None, None),
               (3, "b", "notes.txt", None, None), (4, "a", "2024-01-02_0a", None, None),
               (5, "b", "2024-03-01_b", None, None)]
    schema = "file_id long, dataset string, file_name string, size_bytes long, modified_at timestamp"
    source, table, checkpoint = (os.path.join(scratch, p) for p in ("landing", "latest", "checkpoint"))
    for i in range(0, len(listing), 2):
        spark.createDataFrame(listing[i:i + 2], schema).write.mode("append").parquet(f"{source}/part={i}")
        start_latest_snapshots(spark, source, table, checkpoint).awaitTermination()
    expected = latest_snapshots(snapshot_catalog(spark.createDataFrame(listing, schema)))
    assert sorted(rows(read_latest_snapshots(spark, table))) == sorted(rows(expected))


def test_each_listing_batch_is_merged_into_the_published_one(spark, scratch):
    # Made-up listings, one file each: the first has no dated file, the last has none that is newer.
    listings = [[(1, "a", "notes.txt"), (2, None, None)],
                [(k, f"d{k % 20}", f"2024-01-{k % 28 + 1:02}_{k}") for k in range(60)],
                [(7, None, "2024-01-01_x"), (None, "a", "2024-02-30_a"), (None, "a", "2024-02-03_a"), (9, "d1", "2024-03-01_b")],
                [(9, "d1", "2024-03-01_b"), (3, "d1", "2024-03-01_b"), (4, "a", "2023-12-31_a")]]
    schema = "file_id long, dataset string, file_name string"
    source, table, checkpoint = (os.path.join(scratch, p) for p in ("landing", "latest", "checkpoint"))
    expected = []
    for i in range(len(listings)):
        spark.createDataFrame(listings[i], schema).coalesce(1).write.parquet(f"{source}/part={i}")
        start_latest_snapshots(spark, source, table, checkpoint).awaitTermination()
        everything = spark.createDataFrame([r for some in listings[:i + 1] for r in some], schema)
        expected = rows(latest_snapshots(snapshot_catalog(everything)))
        assert_same_rows(rows(read_latest_snapshots(spark, table)), expected)
    files = lambda: {v: [f for f in os.listdir(f"{table}/{v}") if f.endswith(".parquet")] for v in os.listdir(table) if v.startswith("version=")}
    published = files()
    assert {v: len(f) for v, f in published.items()} == {"version=1": 1, "version=2": 1, "version=3": 1}
    # A stop before the last batch was noted as done: it runs again and publishes the same.
    for name in ("3", ".3.crc"):
        os.remove(f"{checkpoint}/commits/{name}")
    start_latest_snapshots(spark, source, table, checkpoint).awaitTermination()
    assert [v for v, f in files().items() if f != published[v]] == ["version=3"]
    assert_same_rows(rows(read_latest_snapshots(spark, table)), expected)


def test_stream_whose_first_batch_accepts_nothing(spark, scratch):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    schema = with_snapshot_date(STORE_ORDERS)
    source, state, summary = (os.path.join(scratch, p) for p in ("landing", "state", "summary"))
    checkpoint = os.path.join(scratch, "checkpoint")
    spark.createDataFrame([_line(1, "o1", "c1", "2134", d1, country="Canada")], schema).write.partitionBy(
        "snapshot_date").parquet(source)
    start_trusted_orders(spark, source, state, checkpoint, summary).awaitTermination()
    assert read_trusted_orders(spark, state).count() == 0 and read_zip_summary(spark, summary).count() == 0
    later = [_line(2, "o2", "c2", "2134", d2)]
    spark.createDataFrame(later, schema).write.mode("append").partitionBy("snapshot_date").parquet(source)
    start_trusted_orders(spark, source, state, checkpoint, summary).awaitTermination()
    assert [r["row_id"] for r in read_trusted_orders(spark, state).collect()] == [2]
    assert rows(read_zip_summary(spark, summary)) == [("02134", 1, 1, 1, 1.0, 1)]


def test_compaction_does_not_change_the_result(spark, scratch):
    days = [dt.date(2024, 1, d) for d in (1, 2, 3, 4)]
    lines = [
        [_line(10, "o1", "c1", "2134", days[0]), _line(11, "o2", "c2", "2134", days[0])],
        [_line(5, "o1", "c1", "2134", days[1]), _line(12, "o3", "c3", "99", days[1], country="Mexico")],
        [_line(13, "o4", "c4", "10001", days[2]), _line(13, "o4", "c4", "10001", days[2])],
        [_line(3, "o2", "c2", "2134", days[3]), _line(14, "o5", "c5", "10001", days[3], sub=None)],
    ]
    schema = with_snapshot_date(STORE_ORDERS)
    everything = spark.createDataFrame([r for b in lines for r in b], schema)
    for every in (1, 2):
        base = os.path.join(scratch, f"every{every}")
        source, state, summary = (os.path.join(base, p) for p in ("landing", "state", "summary"))
        for batch in lines:
            spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").partitionBy(
                "snapshot_date").parquet(source)
            start_trusted_orders(spark, source, state, os.path.join(base, "checkpoint"), summary,
                                 compact_every=every).awaitTermination()
        assert_same_rows(rows(read_trusted_orders(spark, state)), rows(clean_orders(everything)))
        assert_same_rows(rows(read_zip_summary(spark, summary)), rows(zip_sales_summary(clean_orders(everything))))


def test_untouched_buckets_keep_their_files(spark, scratch):
    days = [dt.date(2024, 1, d) for d in (1, 2)]
    source, state, summary, checkpoint = (os.path.join(scratch, p) for p in ("landing", "state", "summary", "checkpoint"))
    first = [_line(k, f"o{k}", "c1", f"{10000 + k}", days[0]) for k in range(40)]
    second = [_line(100, "o100", "c2", "10003", days[1])]
    written = []
    for lines in (first, second):
        spark.createDataFrame(lines, with_snapshot_date(STORE_ORDERS)).coalesce(1).write.mode("append").partitionBy(
            "snapshot_date").parquet(source)
        start_trusted_orders(spark, source, state, checkpoint, summary, compact_every=1).awaitTermination()
        written.append([sorted(os.listdir(f"{path}/rows/write={len(written)}")) for path in (f"{state}/base", summary)])
    assert all(len(buckets) > 10 for buckets in written[0]) and [len(buckets) for buckets in written[1]] == [1, 1]
    everything = spark.createDataFrame(first + second, with_snapshot_date(STORE_ORDERS))
    assert_same_rows(rows(read_trusted_orders(spark, state)), rows(clean_orders(everything)))
    assert_same_rows(rows(read_zip_summary(spark, summary)), rows(zip_sales_summary(clean_orders(everything))))


def test_work_of_a_long_stream_grows_with_its_lines(spark, scratch):
    source, state, summary, checkpoint = (os.path.join(scratch, p) for p in ("landing", "state", "summary", "checkpoint"))
    schema, everything = with_snapshot_date(STORE_ORDERS), []
    for k in range(6):
        day = dt.date(2024, 1, k + 1)
        # A line of the batch before comes again with a smaller row id.
        lines = [_line(100 + k, f"o{k}", "c1", "2134", day), _line(50 - k, f"o{max(k - 1, 0)}", "c1", "2134", day)]
        spark.createDataFrame(lines, schema).coalesce(1).write.mode("append").partitionBy("snapshot_date").parquet(source)
        everything += lines
        start_trusted_orders(spark, source, state, checkpoint, summary, compact_every=1).awaitTermination()
        wanted = clean_orders(spark.createDataFrame(everything, schema))
        assert_same_rows(rows(read_trusted_orders(spark, state)), rows(wanted))
        assert_same_rows(rows(read_zip_summary(spark, summary)), rows(zip_sales_summary(wanted)))
    for path in (f"{state}/base/rows", f"{summary}/rows"):
        assert sorted(f for f in os.listdir(path) if f.startswith("write=")) == ["write=0", "write=1", "write=3"]


def test_large_deltas_are_not_read_again_with_every_batch(spark, scratch, monkeypatch):
    source, state, checkpoint = (os.path.join(scratch, p) for p in ("landing", "state", "checkpoint"))
    schema, day, looks = with_snapshot_date(STORE_ORDERS), dt.date(2024, 1, 1), []
    # Eight files make eight batches, all of them large here; the last holds a copy of the first line.
    lines = [_line(k + 1, f"o{k % 7}", "c1", "2134", day) for k in range(8)]
    between = orders._deltas_between
    monkeypatch.setattr(orders, "LARGE_DELTA", 0)
    monkeypatch.setattr(orders, "_deltas_between", lambda spark, path, after, upto: looks.append(upto) or between(spark, path, after, upto))
    for k in range(8):
        spark.createDataFrame([lines[k]], schema).coalesce(1).write.mode("append").partitionBy("snapshot_date").parquet(source)
    start_trusted_orders(spark, source, state, checkpoint, compact_every=2).awaitTermination()
    assert looks == [1, 3, 7] and not os.path.exists(f"{state}/base")
    assert_same_rows(rows(read_trusted_orders(spark, state)), rows(clean_orders(spark.createDataFrame(lines, schema))))
    # Once the deltas count as small, the next look merges them all.
    monkeypatch.undo()
    for k in range(8, 16):
        lines.append(_line(k + 1, f"o{k % 7}", "c1", "2134", day))
        spark.createDataFrame([lines[k]], schema).coalesce(1).write.mode("append").partitionBy("snapshot_date").parquet(source)
    start_trusted_orders(spark, source, state, checkpoint, compact_every=2).awaitTermination()
    assert [f for f in os.listdir(f"{state}/base/rows") if f.startswith("write=")] == ["write=15"]
    assert_same_rows(rows(read_trusted_orders(spark, state)), rows(clean_orders(spark.createDataFrame(lines, schema))))


def _steps_before_the_first_shuffle(df):
    return df._jdf.queryExecution().executedPlan().toString().rsplit("Exchange", 1)[1]


def test_lines_are_not_grouped_before_they_are_brought_together(spark, scratch):
    source, state, checkpoint = (os.path.join(scratch, p) for p in ("landing", "state", "checkpoint"))
    schema, day = with_snapshot_date(STORE_ORDERS), dt.date(2024, 1, 1)
    lines = [_line(k, f"o{k // 2}", "c1", "2134", day) for k in range(6)]
    spark.createDataFrame(lines, schema).coalesce(1).write.partitionBy("snapshot_date").parquet(source)
    start_trusted_orders(spark, source, state, checkpoint).awaitTermination()
    trusted = read_trusted_orders(spark, state)
    assert "Aggregate" not in _steps_before_the_first_shuffle(trusted)
    assert_same_rows(rows(trusted), rows(clean_orders(spark.createDataFrame(lines, schema))))


def test_summary_brings_lines_together_before_it_counts(spark, scratch):
    source, state, summary, checkpoint = (os.path.join(scratch, p) for p in ("landing", "state", "summary", "checkpoint"))
    schema, day = with_snapshot_date(STORE_ORDERS), dt.date(2024, 1, 1)
    lines = [_line(k, f"o{k // 2}", "c1", "2134", day) for k in range(6)] + [_line(9, "o0", "c1", "2134", day)]
    # Three files make three batches; the last is summed up by the reader.
    spark.createDataFrame(lines, schema).repartition(3).write.partitionBy("snapshot_date").parquet(source)
    start_trusted_orders(spark, source, state, checkpoint, summary).awaitTermination()
    counted = read_zip_summary(spark, summary)
    assert "Aggregate" not in _steps_before_the_first_shuffle(counted)
    assert rows(counted) == rows(zip_sales_summary(clean_orders(spark.createDataFrame(lines, schema))))


def test_summary_reads_no_landed_file_again(spark, scratch):
    source, state, summary = (os.path.join(scratch, p) for p in ("landing", "state", "summary"))
    schema, day, read = with_snapshot_date(STORE_ORDERS), dt.date(2024, 1, 1), spark.sparkContext.accumulator(0)
    # Made-up lines with NULL and NaN values, a copy, and one that isn't accepted.
    lines = [_line(2, "o1", "c1", "2134", day), _line(1, "o1", "c1", "2134", day), _line(3, None, "c3", " ", day, sales=None),
             _line(4, "o2", "c1", "2134", day, sales=float("nan")), _line(5, "o3", "c2", "2134", day, country="Canada")]
    spark.createDataFrame(lines, schema).coalesce(1).write.partitionBy("snapshot_date").parquet(source)

    def counted(line):
        read.add(1)
        return line

    sink = orders.TrustedOrdersSink(state, summary)
    sink(spark.createDataFrame(spark.read.schema(schema).parquet(source).rdd.map(counted), schema), 0)
    assert read.value == len(lines)
    assert_same_rows(rows(read_zip_summary(spark, summary)), rows(zip_sales_summary(clean_orders(spark.createDataFrame(lines, schema)))))
