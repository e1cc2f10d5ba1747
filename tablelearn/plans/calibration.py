"""Class probabilities from the margins of a support vector machine.

Margins are calibrated on rows that their model has not seen: every fold is scored by
a model of the others.  The probability is the monotone function of the margin that
is closest to the labels (isotonic regression).
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.models import LinearWeights
from ..sources.tables import checkpointed, scratch_path
from .points import fit_text_svm, folded_points

PROBABILITY_SCHEMA = "line_id long, label double, fold int, margin double, probability double"


def svm_class_probabilities(spark: SparkSession, base_dir: str, folds: int = 5, model_path: str | None = None) -> DataFrame:
    """Margin and calibrated probability of every dense point, from a model that did not see it.

    A model of all points is kept at ``model_path`` (by default a new folder of the
    checkpoint directory) with the mapping from margin to probability;
    ``class_probabilities`` applies both to new points.
    """
    data = folded_points(spark, base_dir, folds).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        present = [r[0] for r in data.select("fold").distinct().collect()]
        if len(present) < 2:
            return spark.createDataFrame([], PROBABILITY_SCHEMA)
        parts = [data, *(data.where(F.col("fold") != fold) for fold in present)]
        # Each fit is many short jobs, one after another; side by side they fill the cores.
        with ThreadPool(len(parts)) as threads:
            whole, *models = threads.map(inheritable_thread_target(spark)(fit_text_svm), parts)
        margin = F.lit(None).cast("double")
        for fold, model in zip(present, models):
            margin = F.when(F.col("fold") == fold, model.margin("features")).otherwise(margin)
        scored = checkpointed(data.select("line_id", "label", "fold", margin.alias("margin")))
        mapping = IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="probability").fit(scored)
        path = model_path or scratch_path(spark, "calibrated-svm")
        spark.createDataFrame([(whole.weights,)], "weights array<double>").coalesce(1).write.parquet(f"{path}/weights")
        mapping.save(f"{path}/probabilities")
    finally:
        data.unpersist()
    return mapping.transform(scored).select("line_id", "label", "fold", "margin", "probability")


def class_probabilities(points: DataFrame, model_path: str) -> DataFrame:
    """``points`` with the margin and the probability of label 1 under a kept model."""
    weights = points.sparkSession.read.parquet(f"{model_path}/weights").first()["weights"]
    scored = points.withColumn("margin", LinearWeights(list(weights), 0.0).margin("features"))
    return IsotonicRegressionModel.load(f"{model_path}/probabilities").transform(scored)
