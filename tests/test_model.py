"""The demand regressor: quality bar, save and load, scoring of odd requests."""

import os

import pytest
from pyspark.sql import functions as F

from tripcast.operators import model
from tripcast.plans import demand


@pytest.fixture(scope="module")
def trained(spark, tables_mid):
    # The smallest tables hold about one trip per zone-hour, leaving nothing to
    # learn; the next size up carries the hourly and zonal pattern.
    path = demand.model_path(spark, tables_mid)
    fitted, metrics = demand.train_model(spark, tables_mid, path)
    return fitted, metrics.first(), path


def test_quality_bar_and_split_sizes(spark, tables_mid, trained, scratch):
    _, metrics, _ = trained
    rows = demand.hourly_demand(spark, tables_mid)
    assert metrics["train_rows"] + metrics["test_rows"] == rows.count()
    assert metrics["r2_percent"] > 0
    split = demand.materialise_split(rows, os.path.join(scratch, "split"))
    mean = split.where(~F.col("is_test")).agg(F.avg("label")).first()[0]
    baseline = split.where(F.col("is_test")).agg(F.avg(F.abs(F.col("label") - mean))).first()[0]
    assert metrics["mae"] < baseline


def test_reloaded_model_scores_identically(spark, tables_mid, trained):
    fitted, _, path = trained
    rows = demand.hourly_demand(spark, tables_mid)
    reloaded = model.load_model(spark, path)
    both = model.predict(reloaded, model.predict(fitted, rows, "before"), "after")
    assert both.where(F.col("before") != F.col("after")).count() == 0
    assert both.where(F.col("temperature").isNull()).count() > 0


def test_missing_model_path_fails(spark, scratch):
    with pytest.raises(FileNotFoundError):
        model.load_model(spark, os.path.join(scratch, "nothing-here"))


def test_requests_with_missing_values_get_finite_predictions(spark, tables_mid, trained):
    _, _, path = trained
    scored = demand.score_requests(spark, demand.scoring_requests(spark, tables_mid), path)
    values = [r[0] for r in scored.select("predicted_demand").collect()]
    assert len(values) == demand.scoring_requests(spark, tables_mid).count()
    assert all(v == v and abs(v) != float("inf") for v in values)


def test_single_record_variants(spark, trained):
    _, _, path = trained
    base = {"pickup_hour": 17, "location_id": 142, "temperature": 22.5, "precipitation": 0.8,
            "weathercode": 51}
    with_day = demand.score_one_request(spark, {**base, "day_of_week": 0}, path).first()
    with_date = demand.score_one_request(spark, {**base, "pickup_date": "2025-01-06 "}, path).first()
    assert with_date["day_of_week"] == 0
    assert with_day["predicted_demand"] == with_date["predicted_demand"]
    supplied = demand.score_one_request(
        spark, {**base, "day_of_week": 4, "pickup_date": "2025-01-06"}, path).first()
    assert supplied["day_of_week"] == 4
    with pytest.raises(KeyError, match="temperature"):
        demand.score_one_request(spark, {k: v for k, v in base.items() if k != "temperature"}, path)
    with pytest.raises(ValueError):
        demand.score_one_request(spark, [17, 142], path)


def test_r2_for_constant_and_ordinary_labels(spark):
    perfect = spark.createDataFrame([(2.0, 2.0), (2.0, 2.0)], "label double, prediction double")
    off = spark.createDataFrame([(2.0, 2.0), (2.0, 3.0)], "label double, prediction double")
    usual = spark.createDataFrame([(1.0, 1.5), (3.0, 2.5)], "label double, prediction double")

    def r(df):
        return model.regression_metrics(df).first()

    assert r(perfect)["r2_percent"] == 100.0 and r(off)["r2_percent"] == 0.0
    assert r(usual)["r2_percent"] == 75.0 and r(usual)["mae"] == 0.5 and r(usual)["test_rows"] == 2
