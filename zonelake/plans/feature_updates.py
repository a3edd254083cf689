"""The per-ZIP feature table kept current from changes, without rebuilding it.

Everything the table shows follows from counts and sums per ZIP code.  A change
is a set of such counts and sums with a plus or a minus sign, added to the stored
ones; then only the ZIP codes it touches get new features.  Sums are decimals, and
values that are NaN or infinite are counted apart, so taking back a change
restores the table exactly.

Order lines count once however often they were delivered, so the number of
deliveries of each distinct line is stored too.  Incomes and shops arrive as
whole snapshots; their change is the difference to what is stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.functions.postcodes import zip5
from zonelake.lake import materialize
from zonelake.operators.quality import all_not_null
from zonelake.plans.products import FEATURE_COLUMNS
from zonelake.plans.trusted import US
from zonelake.sources.buckets import BucketedTable, bucket_of

BUCKETS = 16
AMOUNT = "decimal(38,14)"
#: Amounts from here on count as infinite.
HUGE = 1e20
#: What is added up per ZIP code, kind ('category', 'shop' or 'income') and value.
SUMS = {"n": "long", "amount": AMOUNT, "amounts": "long", "nans": "long", "highs": "long", "lows": "long", "units": "long", "counts": "long"}
KEY = ["zipcode", "kind", "value"]


def _facts(df: DataFrame, kind: str, value: Column, sign: Column, amount: Column | None = None, units: Column | None = None) -> DataFrame:
    """Signed counts and sums of rows with a ``zipcode``."""
    amount = F.lit(None).cast("double") if amount is None else amount.cast("double")
    units = F.lit(None).cast("long") if units is None else units.cast("long")
    regular = F.abs(amount) < HUGE
    count = lambda condition: F.sum(F.when(condition, sign).otherwise(0)).cast("long")
    sums = {"n": F.sum(sign).cast("long"), "amount": F.sum(F.when(regular, amount).otherwise(0.0).cast(AMOUNT) * sign).cast(AMOUNT),
            "amounts": count(amount.isNotNull()), "nans": count(F.isnan(amount)), "highs": count((amount >= HUGE) & ~F.isnan(amount)),
            "lows": count(amount <= -HUGE), "units": F.sum(F.coalesce(units, F.lit(0)) * sign).cast("long"), "counts": count(units.isNotNull())}
    return (df.groupBy("zipcode", F.lit(kind).alias("kind"), value.alias("value")).agg(*[c.alias(name) for name, c in sums.items()]))


def _added(facts: list[DataFrame]) -> DataFrame:
    """Facts of one key added up; those that cancel out are left out."""
    total = reduce(DataFrame.unionByName, facts).groupBy(*KEY).agg(*[F.sum(c).cast(kind).alias(c) for c, kind in SUMS.items()])
    return total.where(reduce(Column.__or__, [F.col(c) != 0 for c in SUMS]))


def _negated(facts: DataFrame) -> DataFrame:
    return facts.select(*KEY, *[(-F.col(c)).cast(kind).alias(c) for c, kind in SUMS.items()])


def _deliveries(lines: DataFrame, sign: int) -> DataFrame:
    """Trusted order lines by the digest of all that makes them distinct."""
    body = [c for c in lines.columns if c not in ("row_id", "snapshot_date")]
    trusted = lines.where((F.col("country_region") == US) & all_not_null(["postal_code", "sub_region"]))
    # Zeros are equal whatever their sign.
    alike = F.to_json(F.struct(*[(F.col(c) + 0.0 if kind == "double" else F.col(c)).alias(c) for c, kind in lines.dtypes if c in body]))
    return trusted.select(F.sha2(alike, 256).alias("line"), zip5("postal_code").alias("zipcode"), "category", "sales", "quantity", F.lit(sign).alias("copies"))


def features_of(facts: DataFrame) -> DataFrame:
    """The feature table's row of every ZIP code with a shop."""
    def ranked(kind: str) -> Column:
        value = F.struct((-F.col("n")).alias("n"), F.col("value").isNull().alias("missing"), "value")
        return F.array_sort(F.collect_list(F.when((F.col("kind") == kind) & (F.col("n") > 0), value)))

    def total(kind: str, column: str) -> Column:
        return F.sum(F.when(F.col("kind") == kind, F.col(column)))

    def mean(kind: str) -> Column:
        nan, high, low = (total(kind, c) > 0 for c in ("nans", "highs", "lows"))
        return (F.when(total(kind, "amounts") > 0, F.when(nan | high & low, float("nan")).when(high, float("inf")).when(low, float("-inf"))
                       .otherwise(total(kind, "amount").cast("double") / total(kind, "amounts"))))

    wide = facts.groupBy("zipcode").agg(
        ranked("category").alias("categories"), ranked("shop").alias("shops"), mean("income").alias("average_income"),
        mean("category").alias("average_sales"),
        F.when(total("category", "counts") > 0, total("category", "units") / total("category", "counts")).alias("average_order_quantity"))
    tops = {f"top_category_{k + 1}": F.get("categories", F.lit(k))["value"] for k in range(3)}
    tops |= {f"top_shop_{k + 1}": F.get("shops", F.lit(k))["value"] for k in range(5)}
    return wide.where(F.size("shops") > 0).withColumns(tops).select(*FEATURE_COLUMNS)


def _stored(path: str) -> tuple[BucketedTable, BucketedTable, BucketedTable]:
    text = ", ".join(f"{c} {'double' if c.startswith('average') else 'string'}" for c in FEATURE_COLUMNS)
    return (BucketedTable(f"{path}/lines", "line string, zipcode string, category string, sales double, quantity long, copies long"),
            BucketedTable(f"{path}/facts", "zipcode string, kind string, value string, " + ", ".join(f"{c} {kind}" for c, kind in SUMS.items())),
            BucketedTable(f"{path}/features", text))


def stored_features(spark: SparkSession, path: str) -> DataFrame:
    return _stored(path)[2].read(spark).select(*FEATURE_COLUMNS)


def _touched(df: DataFrame) -> list[int]:
    return [r.bucket for r in df.select("bucket").distinct().collect()]


def update_features(spark: SparkSession, path: str, change: int, added: DataFrame | None = None, removed: DataFrame | None = None,
                    income: DataFrame | None = None, shops: DataFrame | None = None) -> DataFrame:
    """Apply one change to the feature table stored below ``path``, and return the table.

    ``added`` and ``removed`` are raw order lines.  ``income`` (raw rows) and
    ``shops`` (trusted ones) replace what is stored of them; None leaves it.
    Changes are numbered upwards.  One that is applied already does nothing,
    and one that stopped midway can be applied again.
    """
    lines, facts, features = _stored(path)
    if change <= max(features.newest(spark).values(), default=change - 1):
        return stored_features(spark, path)
    changes = []
    deliveries = [_deliveries(df, sign) for df, sign in ((added, 1), (removed, -1)) if df is not None]
    if deliveries:
        details = ["zipcode", "category", "sales", "quantity"]
        counted = reduce(DataFrame.union, deliveries).groupBy("line").agg(F.sum("copies").alias("more"), *[F.first(c).alias(c) for c in details])
        counted = materialize(counted.withColumn("bucket", bucket_of("zipcode", BUCKETS)), "changed-lines")
        buckets = _touched(counted)
        both = lines.read(spark, change, buckets).unionByName(counted.withColumnRenamed("more", "copies").withColumn("new", F.lit(True)), True)
        now = both.groupBy("line", "bucket").agg(
            F.sum(F.when(F.col("new").isNull(), F.col("copies"))).alias("before"), F.sum("copies").alias("copies"),
            *[F.first(c).alias(c) for c in details])
        now = materialize(now, "lines")
        lines.write(now.where(F.col("copies") != 0).drop("before"), change, buckets)
        turned = (F.col("copies") > 0).cast("int") - (F.coalesce("before", F.lit(0)) > 0).cast("int")
        turned_lines = now.withColumn("sign", turned).where(F.col("sign") != 0)
        changes.append(_facts(turned_lines, "category", F.col("category"), F.col("sign"), F.col("sales"), F.col("quantity")))
    for kind, rows, value, amount in (("income", income, F.lit(None).cast("string"), F.col("total_income") if income is not None else None),
                                      ("shop", shops, F.col("shop"), None)):
        if rows is not None:
            new = _facts(rows.withColumn("zipcode", zip5("zipcode")), kind, value, F.lit(1), amount)
            changes += [new, _negated(facts.read(spark, change).where(F.col("kind") == kind))]
    if not changes:
        return stored_features(spark, path)
    delta = materialize(_added(changes).withColumn("bucket", bucket_of("zipcode", BUCKETS)), "changed-facts")
    buckets, zips = _touched(delta), delta.select("zipcode").distinct()
    total = _added([facts.read(spark, change, buckets).drop("bucket"), delta.drop("bucket")])
    facts.write(total.withColumn("bucket", bucket_of("zipcode", BUCKETS)), change, buckets)

    def same_zip(a: DataFrame, how: str) -> DataFrame:
        return a.join(zips.withColumnRenamed("zipcode", "changed"), F.col("zipcode").eqNullSafe(F.col("changed")), how)

    renewed = features_of(same_zip(facts.read(spark, change + 1, buckets), "left_semi")).withColumn("bucket", bucket_of("zipcode", BUCKETS))
    features.write(same_zip(features.read(spark, change, buckets), "left_anti").unionByName(renewed), change, buckets)
    return stored_features(spark, path)
