"""Regression, validation and classification jobs over the shared tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from adloom.operators import models as md
from adloom.session import scratch_path
from adloom.sources.tables import table_scan

SEED = 42


def _samples(spark: SparkSession, root: str) -> DataFrame:
    return md.holdout_split(md.usable_samples(table_scan(spark, root, "regression_samples"),
                                              targets=()), seed=SEED)


def _fit_holdout_model(samples: DataFrame) -> md.MlpModel:
    return md.fit_mlp_models(md.usable_samples(samples), {"holdout": ~F.col("holdout")})["holdout"]


def save_model(spark: SparkSession, model: md.MlpModel, name: str) -> str:
    """Write the fitted weights as one JSON text record; returns the path."""
    path = scratch_path(spark, name)
    spark.createDataFrame([(model.to_json(),)], "model string").coalesce(1).write.text(path)
    return path


def mlp_regression_fit(spark: SparkSession, root: str) -> DataFrame:
    """Fit the 5-5-5-2 tanh network on the training split and predict both
    targets for every sample with all five inputs; the weights are saved."""
    samples = _samples(spark, root)
    model = _fit_holdout_model(samples)
    save_model(spark, model, "mlp_weights")
    return samples.select("sample_id", *model.prediction_columns())


def holdout_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Held-out MSE and R-squared per target for the 80/20 split."""
    samples = md.usable_samples(_samples(spark, root))
    model = _fit_holdout_model(samples)
    return md.holdout_metrics(samples.select("*", *model.prediction_columns()))


def kfold_press(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Ten contiguous folds by sample id. Per target and fold: the squared
    gaps between the fold model (trained without that fold) and the holdout
    model on the fold's rows (``press_vs_holdout``), and between the fold
    model and the observed values (``press``, the conventional figure).

    All eleven networks train in the same Spark passes, and the scoring is
    one pass: the fold models' parameters are a table of ``k`` rows, joined
    to the samples on the fold by broadcast (its size is fixed by ``k``),
    so each row is scored by its own fold's model with one network
    expression; then rows are grouped by fold.
    """
    samples = md.contiguous_folds(md.usable_samples(_samples(spark, root)), k=k)
    masks = {"holdout": ~F.col("holdout")}
    masks.update({f"fold_{f}": F.col("fold") != f for f in range(k)})
    models = md.fit_mlp_models(samples, masks)
    schema = StructType([StructField("fold", IntegerType()), StructField("_params", md.PARAMS_TYPE)])
    fold_params = spark.createDataFrame([(f, models[f"fold_{f}"].params_row()) for f in range(k)], schema)
    scored = md.predict_by_row_model(
        samples.select("fold", *md.FEATURES, *md.TARGETS, *models["holdout"].prediction_columns("_hold"))
        .join(F.broadcast(fold_params), "fold"), "_params", suffix="_fold")
    aggs = [F.count(F.lit(1)).alias("rows")]
    for t in md.TARGETS:
        aggs += [F.sum(F.pow(F.col(f"{t}_fold") - F.col(f"{t}_hold"), 2)).alias(f"{t}_vs_hold"),
                 F.sum(F.pow(F.col(f"{t}_fold") - F.col(t), 2)).alias(f"{t}_press")]
    per_target = F.array(*[F.struct(F.lit(t).alias("target"), F.col(f"{t}_vs_hold").alias("press_vs_holdout"),
                                    F.col(f"{t}_press").alias("press")) for t in md.TARGETS])
    return scored.groupBy("fold").agg(*aggs).select("fold", "rows", F.inline(per_target)).select(
        "target", "fold", "rows", "press_vs_holdout", "press")


def top_class(spark: SparkSession, root: str) -> DataFrame:
    """Winning class and confidence of each embedding's first five scores."""
    return md.top_class(table_scan(spark, root, "embeddings", ["vec_id", "embedding"]))


TOP_CLASS_SQL = """
WITH e AS (SELECT vec_id, embedding[1:5]::DOUBLE[] AS s,
                  embedding IS NOT NULL AND len(embedding) >= 5 AS ok FROM embeddings)
SELECT vec_id, CASE WHEN ok THEN ['a', 'b', 'c', 'd', 'e'][list_position(s, list_max(s))] END AS class,
       CASE WHEN ok THEN list_max(s) END AS confidence
FROM e
"""
