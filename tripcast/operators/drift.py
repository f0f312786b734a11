"""How far the rows a model is asked about differ from those it learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.schemas import DEMAND_FEATURES


def feature_drift(training: DataFrame, requests: DataFrame, features=DEMAND_FEATURES) -> DataFrame:
    """Missing shares, values out of range and the greatest gap between distributions.

    ``max_gap`` is the two-sample Kolmogorov-Smirnov distance. Rows are counted per
    feature and value first, so the running sums go over distinct values only.
    """

    def values(rows: DataFrame, side: int) -> DataFrame:
        number = lambda c: F.nullif(F.col(c).cast("double"), F.lit(float("nan")))
        return rows.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("feature"), number(c).alias("value"), F.lit(side).alias("side")) for c in features])))

    counts = (values(training, 0).unionByName(values(requests, 1)).groupBy("feature", "value")
              .agg(F.count_if(F.col("side") == 0).alias("t"), F.count_if(F.col("side") == 1).alias("r")))
    present = F.col("value").isNotNull()
    whole = Window.partitionBy("feature")
    running = whole.orderBy(F.asc_nulls_first("value")).rowsBetween(Window.unboundedPreceding, 0)
    some = lambda c: F.when(present, F.col(c)).otherwise(0)
    seen = F.when(present & (F.col("t") > 0), F.col("value"))
    ranked = counts.select(
        "feature", "value", "t", "r", F.sum(some("t")).over(running).alias("t_to"), F.sum(some("r")).over(running).alias("r_to"),
        F.sum(some("t")).over(whole).alias("t_all"), F.sum(some("r")).over(whole).alias("r_all"),
        F.min(seen).over(whole).alias("low"), F.max(seen).over(whole).alias("high"))
    outside = F.when((F.col("value") < F.col("low")) | (F.col("value") > F.col("high")), F.col("r")).otherwise(0)
    both = (F.max("t_all") > 0) & (F.max("r_all") > 0)
    gap = F.abs(F.try_divide("t_to", "t_all") - F.try_divide("r_to", "r_all"))
    missing = lambda c: F.try_divide(F.sum(F.when(~present, F.col(c)).otherwise(0)), F.sum(c))
    found = ranked.groupBy("feature").agg(
        missing("t").alias("training_missing"), missing("r").alias("request_missing"),
        F.when(both, F.try_divide(F.sum(outside), F.max("r_all"))).alias("outside_share"), F.when(both, F.max(gap)).alias("max_gap"))
    names = training.sparkSession.createDataFrame([(c,) for c in features], "feature string")
    return names.join(found, "feature", "left").select(
        "feature", F.col("training_missing").alias("train_missing"), "request_missing", "outside_share", "max_gap")
