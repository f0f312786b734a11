"""The hourly demand regressor: gradient-boosted trees in a Spark ML pipeline.

Training, evaluation and scoring all run as Spark jobs over distributed rows;
only the fitted trees and a handful of metrics reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.functions import day_of_week, parse_date_key
from tripcast.schemas import DEMAND_FEATURES, FEATURE_TYPES
from tripcast.sources.sinks import path_exists

# Stand-in for a missing feature: below every real value, so the trees can
# route missing readings to their own side instead of dropping the row.
MISSING_FEATURE = -999.0

GBT_DEFAULTS = {"maxIter": 100, "stepSize": 0.1, "maxDepth": 6, "maxBins": 256, "seed": 42}


def _filled(c: str) -> str:
    return f"_feature_{c}"


def fill_missing_stage(features=DEMAND_FEATURES) -> SQLTransformer:
    """Replace null and NaN features by the sentinel, inside the saved pipeline."""
    exprs = ", ".join(
        f"coalesce(nanvl(CAST({c} AS DOUBLE), {MISSING_FEATURE}D), {MISSING_FEATURE}D) AS {_filled(c)}"
        for c in features)
    return SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")


def default_estimator() -> GBTRegressor:
    return GBTRegressor(**GBT_DEFAULTS)


def estimator_tag(estimator) -> str:
    """Name of a regressor's class with a digest of its settings."""
    settings = sorted((p.name, str(v)) for p, v in estimator.extractParamMap().items()
                      if p.name not in ("featuresCol", "labelCol", "predictionCol"))
    return f"{type(estimator).__name__.lower()}-{hashlib.sha1(repr(settings).encode()).hexdigest()[:10]}"


def demand_pipeline(estimator=None, features=DEMAND_FEATURES) -> Pipeline:
    """Preparation of the features, then ``estimator`` (any regressor; boosted trees by default)."""
    assembler = VectorAssembler(inputCols=[_filled(c) for c in features], outputCol="_features",
                                handleInvalid="keep")
    regressor = (estimator or default_estimator()).copy()
    regressor = regressor.setFeaturesCol("_features").setLabelCol("label").setPredictionCol("prediction")
    return Pipeline(stages=[fill_missing_stage(features), assembler, regressor])


def fit_demand_model(train_rows: DataFrame, estimator=None) -> PipelineModel:
    return demand_pipeline(estimator).fit(train_rows)


def predict(model: PipelineModel, rows: DataFrame, output: str = "predicted_demand") -> DataFrame:
    """Input columns plus the model's prediction under ``output``."""
    scored = model.transform(rows)
    return scored.select(*rows.columns, F.col("prediction").alias(output))


def regression_metrics(scored: DataFrame, label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    """One row: held-out rows, MAE and R-squared times 100.

    R-squared is 1 - residual / total sum of squares around the mean; for a
    constant label it is 100 on a perfect fit and 0 otherwise.
    """
    y, p = F.col(label), F.col(prediction)
    agg = scored.agg(F.count(F.lit(1)).alias("n"),
                     F.avg(F.abs(y - p)).alias("mae"),
                     F.sum((y - p) * (y - p)).alias("ss_res"),
                     (F.var_pop(y) * F.count(y)).alias("ss_tot"))
    r2 = (F.when(F.col("ss_tot") > 0, F.lit(100.0) * (F.lit(1.0) - F.col("ss_res") / F.col("ss_tot")))
           .when(F.col("ss_res") == 0, F.lit(100.0))
           .otherwise(F.lit(0.0)))
    return agg.select(F.col("n").alias("test_rows"), "mae", r2.alias("r2_percent"))


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved pipeline; a path without a saved model raises FileNotFoundError."""
    if not path_exists(spark, f"{path}/metadata"):
        raise FileNotFoundError(f"no saved demand model at {path}")
    return PipelineModel.load(path)


def prepare_scoring_input(requests: DataFrame, keep=("request_id",)) -> DataFrame:
    """Complete requests with ``day_of_week`` and arrange the six features.

    A supplied weekday wins, even when it disagrees with ``pickup_date``;
    otherwise it is derived from the trimmed date (Monday 0), or null when the
    date is missing or is not ``YYYY-MM-DD``. Fails naming any missing feature.
    """
    cols = set(requests.columns)
    missing = [c for c in DEMAND_FEATURES
               if c not in cols and not (c == "day_of_week" and "pickup_date" in cols)]
    if missing:
        raise KeyError(f"scoring input lacks feature columns: {', '.join(missing)}")
    derived = day_of_week(parse_date_key("pickup_date")) if "pickup_date" in cols else None
    if "day_of_week" in cols:
        dow = F.col("day_of_week").cast("long")
        if derived is not None:
            dow = F.coalesce(dow, derived)
    else:
        dow = derived
    feats = [(dow if c == "day_of_week" else F.col(c)).cast(FEATURE_TYPES[c]).alias(c)
             for c in DEMAND_FEATURES]
    return requests.select(*[c for c in keep if c in cols], *feats)


def record_frame(spark: SparkSession, record) -> DataFrame:
    """A one-row DataFrame from a mapping of field names to values (or a DataFrame as is)."""
    if isinstance(record, DataFrame):
        return record
    if not isinstance(record, Mapping):
        raise ValueError("scoring input must be a record (mapping of field names) or a DataFrame")
    fields, values = [], []
    for name, value in record.items():
        dtype = FEATURE_TYPES.get(name, T.StringType())
        if value is not None:
            if isinstance(dtype, T.DoubleType):
                value = float(value)
            elif isinstance(dtype, T.LongType):
                value = int(value)
            else:
                value = str(value)
        fields.append(T.StructField(name, dtype))
        values.append(value)
    return spark.createDataFrame([tuple(values)], T.StructType(fields))
