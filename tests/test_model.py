import os
import random

from zonelake.plans.model import holdout_error, predict_income, predict_panel_income_query


def test_model_learns_a_linear_relation(spark):
    # Made-up ZIP features whose income depends linearly on sales and shop counts.
    rnd = random.Random(7)
    data = []
    for i in range(400):
        sales, shops = rnd.uniform(10, 500), float(rnd.randint(1, 30))
        income = 20000 + 90 * sales + 1500 * shops + rnd.gauss(0, 500)
        data.append((f"{i:05d}", income, sales, 3.0, shops, float(min(shops, 5)), 0.0,
                     rnd.choice(["Tech", "Furniture"]), rnd.choice(["bakery", "cafe"]),
                     "holdout" if i % 5 == 0 else "train"))
    inputs = spark.createDataFrame(data, "zipcode string, label double, average_sales double, "
                                         "average_order_quantity double, shops double, shop_types double, "
                                         "no_sales double, top_category_1 string, top_shop_1 string, split string")
    predictions = predict_income(inputs, reg_param=0.0)
    assert predictions.count() == 400
    err = holdout_error(predictions).first()
    assert err["zips"] == 80 and err["model_rmse"] < 0.1 * err["mean_rmse"]


def test_panel_income_is_predicted_better_than_by_the_mean(spark, data_dir):
    predictions = predict_panel_income_query(spark, os.path.join(data_dir, "sf0.01"))
    assert predictions.count() == predictions.select("zipcode").distinct().count()
    err = holdout_error(predictions).first()
    assert err["zips"] > 100 and err["model_rmse"] < 0.75 * err["mean_rmse"]
