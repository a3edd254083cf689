"""The predictive use of the feature table: income per ZIP from sales and shop mix.

A linear regression (Spark MLlib, trained on the cluster) predicts a ZIP's
mean income from its sales features and its shop profile.  ZIPs are split
into training and hold-out sets by a hash of the ZIP code, so the split is
stable across runs and machines; every ZIP, with or without known income,
gets a prediction.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.lake import materialize
from zonelake.plans.products import feature_table, keyed, sales_features, top_shops
from zonelake.plans.trusted import clean_orders, clean_shops
from zonelake.sources.inputs import raw_table

NUMERIC = ["average_sales", "average_order_quantity", "shops", "shop_types"]
CATEGORICAL = ["top_category_1", "top_shop_1"]


def model_inputs(features: DataFrame, shops: DataFrame, holdout_share: int = 20) -> DataFrame:
    """Feature rows with shop counts, NULL/NaN measures filled with 0 plus flags, and a stable split."""
    counts = keyed(shops).groupBy("zipcode").agg(F.count(F.lit(1)).cast("double").alias("shops"),
                                                 F.countDistinct("shop").cast("double").alias("shop_types"))
    rows = features.join(counts, "zipcode", "left")
    filled = rows.select(
        "zipcode", F.nanvl("average_income", F.lit(None)).alias("label"),
        *[F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None)), F.lit(0.0)).alias(c) for c in NUMERIC],
        F.col("average_sales").isNull().cast("double").alias("no_sales"),
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in CATEGORICAL])
    bucket = F.pmod(F.xxhash64("zipcode"), F.lit(100))
    return filled.withColumn("split", F.when(bucket < holdout_share, "holdout").otherwise("train"))


def predict_income(inputs: DataFrame, reg_param: float = 0.1) -> DataFrame:
    """Fit on the training ZIPs with known income; predict every ZIP.

    Returns zipcode, split, average_income (NULL where unknown) and
    predicted_income.
    """
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC + ["no_sales"] + [f"{c}_vec" for c in CATEGORICAL],
                                outputCol="features")
    regression = LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                                  elasticNetParam=0.0, standardization=True)
    train = inputs.where((F.col("split") == "train") & F.col("label").isNotNull())
    model = Pipeline(stages=[*indexers, encoder, assembler, regression]).fit(train)
    return model.transform(inputs).select(
        "zipcode", "split", F.col("label").alias("average_income"), F.col("prediction").alias("predicted_income"))


def holdout_error(predictions: DataFrame) -> DataFrame:
    """Root mean squared error of the model and of predicting the training mean, on the hold-out ZIPs."""
    known = predictions.where(F.col("average_income").isNotNull())
    y, train, held = F.col("average_income"), F.col("split") == "train", F.col("split") == "holdout"
    sums = known.agg(
        F.count_if(held).alias("zips"),
        F.sum(F.when(train, y)).alias("_ts"), F.count_if(train).alias("_tn"),
        F.sum(F.when(held, y)).alias("_s1"), F.sum(F.when(held, y * y)).alias("_s2"),
        F.sum(F.when(held, F.pow(F.col("predicted_income") - y, 2))).alias("_se"))
    m, n = F.col("_ts") / F.col("_tn"), F.col("zips")
    # Squared error of a constant m, expanded: sum(y^2) - 2 m sum(y) + n m^2.
    mean_se = F.col("_s2") - 2 * m * F.col("_s1") + n * m * m
    return sums.select("zips", F.sqrt(F.col("_se") / n).alias("model_rmse"),
                       F.sqrt(F.greatest(mean_se, F.lit(0.0)) / n).alias("mean_rmse"))


def predict_zip_income_query(spark: SparkSession, root: str) -> DataFrame:
    income = raw_table(spark, root, "zip_income")
    orders = clean_orders(raw_table(spark, root, "store_orders"))
    shops = clean_shops(raw_table(spark, root, "shop_pages"), raw_table(spark, root, "zip_centroids"))
    return predict_income(materialize(model_inputs(feature_table(income, orders, shops), shops), "model-inputs"))


def panel_features(income: DataFrame, sales: DataFrame, shops: DataFrame) -> DataFrame:
    """Features of every ZIP of a market panel, with the mean of its yearly incomes per return.

    Repeated income rows count once.  NaN and negative amounts (returns) are
    left out of the mean sale.
    """
    yearly = keyed(income.distinct()).groupBy("zipcode").agg(F.avg("income_per_return").alias("average_income"))
    sold = sales.withColumn("sales", F.when((F.col("sales") >= 0) & ~F.isnan("sales"), F.col("sales")))
    return yearly.join(sales_features(sold), "zipcode", "full").join(top_shops(shops), "zipcode", "full")


def predict_panel_income_query(spark: SparkSession, root: str) -> DataFrame:
    """Income per ZIP of the market panel, predicted from what is sold there and which shops it has."""
    income, sales, shops = (raw_table(spark, root, f"panel_{name}") for name in ("income", "sales", "shops"))
    return predict_income(materialize(model_inputs(panel_features(income, sales, shops), shops), "model-inputs"))
