"""Point-table jobs: parsing, width profiles, dense expansion, and the linear
models fitted on parsed points (least squares, logistic regression, SVM).

Each point table is a table of raw text lines (``line_id``, ``line``).
Splits are by a hash of ``line_id``, so they do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import key_unit_hash
from ..operators import metrics as M
from ..operators.linear import fit_least_squares
from ..operators.models import (LinearWeights, classify, fit_least_squares_vectors, fit_linear_svm, fit_logistic,
                                fit_logistic_vectors, fit_penalized_logistic, fit_svm_vectors, margin_of)
from ..operators.sampling import split_label
from ..sources import points as PT
from ..sources.tables import checkpointed, read_table, scratch_path


def _lines(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return read_table(spark, base_dir, table).select("line_id", "line")


# -- parsing -----------------------------------------------------------------
#
# Each parsing job writes the lines it sets aside, with the first rule each broke,
# to ``quarantine_path`` (by default a new folder of the checkpoint directory).

def _keep_bad_lines(spark: SparkSession, parsed: PT.Parsed, quarantine_path: str | None) -> DataFrame:
    parsed.quarantine.write.parquet(quarantine_path or scratch_path(spark, "bad-lines"))
    return parsed.rows


def _libsvm_points(spark: SparkSession, base_dir: str, num_features: int | None = None) -> PT.Parsed:
    return PT.parse_libsvm(_lines(spark, base_dir, "libsvm_points"), num_features=num_features)


def _dense_points(spark: SparkSession, base_dir: str, width: int = 16, keep: bool = False) -> PT.Parsed:
    return PT.parse_dense(_lines(spark, base_dir, "dense_points"), width=width, keep=keep)


def _lpsa_points(spark: SparkSession, base_dir: str, width: int = 8, keep: bool = False) -> PT.Parsed:
    return PT.parse_dense(_lines(spark, base_dir, "lpsa_points"), width=width, comma_separated=True, keep=keep)


def libsvm_parse(
    spark: SparkSession, base_dir: str, num_features: int | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Label and sparse features of each good LIBSVM line."""
    return _keep_bad_lines(spark, _libsvm_points(spark, base_dir, num_features), quarantine_path)


def libsvm_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """LIBSVM lines set aside by the parser, with the rule each broke."""
    return PT.libsvm_entries(_lines(spark, base_dir, "libsvm_points")).quarantine


def dense_points_parse(spark: SparkSession, base_dir: str, width: int = 16, quarantine_path: str | None = None) -> DataFrame:
    """Label and fixed-width dense features of ``label x1 ... x16`` lines."""
    return _keep_bad_lines(spark, _dense_points(spark, base_dir, width, keep=True), quarantine_path)


def lpsa_points_parse(spark: SparkSession, base_dir: str, width: int = 8, quarantine_path: str | None = None) -> DataFrame:
    """Label and features of ``y,x1 x2 ...`` lines (commas are separators)."""
    return _keep_bad_lines(spark, _lpsa_points(spark, base_dir, width, keep=True), quarantine_path)


def cluster_points_positional_parse(spark: SparkSession, base_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Coordinates of ``n i:v ...`` lines by token position, indices ignored."""
    return _keep_bad_lines(spark, PT.parse_positional(_lines(spark, base_dir, "cluster_points"), keep=True), quarantine_path)


def term_counts_parse(spark: SparkSession, base_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Bag-of-words rows of the LIBSVM-format term-count corpus."""
    return _keep_bad_lines(spark, PT.parse_term_counts(_lines(spark, base_dir, "term_counts")), quarantine_path)


def point_vector_width(
    spark: SparkSession, base_dir: str, tables: Sequence[str] = ("libsvm_points", "cluster_points", "term_counts")
) -> DataFrame:
    """Width, entries per line and last index per LIBSVM-format table, exposing ragged input."""
    frames = []
    for t in tables:
        e = PT.libsvm_entries(_lines(spark, base_dir, t)).rows
        last = F.when(F.size("indices") > 0, F.element_at("indices", -1) + 1)
        frames.append(
            e.agg(
                F.lit(t).alias("table_name"),
                F.count("*").alias("good_lines"),
                F.max("max_i").cast("int").alias("width"),
                F.min(F.size("indices")).cast("int").alias("min_entries"),
                F.max(F.size("indices")).cast("int").alias("max_entries"),
                F.min(last).cast("int").alias("min_last_index"),
                F.max(last).cast("int").alias("max_last_index"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def libsvm_dense_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed LIBSVM points with features expanded to dense arrays (absent = 0)."""
    rows = _libsvm_points(spark, base_dir).rows
    return rows.select("line_id", "label", PT.dense_from_sparse("size", "indices", "values").alias("features"))


# -- models on LIBSVM points ---------------------------------------------------

def _sparse_split(spark: SparkSession, base_dir: str) -> tuple[DataFrame, int]:
    """LIBSVM points as sparse vectors with their split, and the feature count."""
    parsed = _libsvm_points(spark, base_dir)
    size = parsed.size or 0
    rows = parsed.rows.withColumn("split", split_label("line_id"))
    vectors = PT.sparse_vectors(rows, max(size, 1)).select("line_id", "split", "label", "features")
    return vectors.persist(StorageLevel.MEMORY_AND_DISK), size


def regression_metrics_rows(spark: SparkSession, base_dir: str) -> list[tuple]:
    """(metric, item, value) rows of least squares on an 80/20 split of LIBSVM points."""
    data, size = _sparse_split(spark, base_dir)
    try:
        counts = data.agg(
            F.count_if(F.col("split") == "train").alias("train"),
            F.count_if(F.col("split") == "test").alias("test"),
        ).first()
        rows = [
            ("train_rows", None, float(counts["train"])),
            ("test_rows", None, float(counts["test"])),
            ("num_features", None, float(size)),
        ]
        if counts["train"] == 0:
            return rows
        model = fit_least_squares_vectors(data.where(F.col("split") == "train"))
        scored = model.transform(data)
        met = M.regression_metrics_many(
            scored,
            "label",
            {
                "train": (F.col("prediction"), F.col("split") == "train"),
                "test": (F.col("prediction"), F.col("split") == "test"),
            },
        )
        rows.append(("train_mse", None, met["train"]["mse"]))
        for name in ("mse", "rmse", "mae", "r2"):
            rows.append((name, None, met["test"][name]))
        rows.append(("intercept", None, float(model.intercept)))
        weights = model.coefficients.toArray()
        for j in range(min(3, len(weights))):
            rows.append(("coefficient", f"feature_{j}", float(weights[j])))
        return rows
    finally:
        data.unpersist()


def regression_task(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.createDataFrame(regression_metrics_rows(spark, base_dir), "metric string, item string, value double")


def classification_metrics_rows(spark: SparkSession, base_dir: str) -> list[tuple]:
    """(metric, value) rows of logistic regression on an 80/20 split of LIBSVM points."""
    data, _ = _sparse_split(spark, base_dir)
    try:
        counts = data.agg(
            F.count_if(F.col("split") == "train").alias("train"),
            F.count_if(F.col("split") == "test").alias("test"),
        ).first()
        rows = [("train_rows", float(counts["train"])), ("test_rows", float(counts["test"]))]
        if counts["train"] == 0 or counts["test"] == 0:
            return rows
        model = fit_logistic_vectors(data.where(F.col("split") == "train"), max_iter=100)
        test = model.transform(data.where(F.col("split") == "test")).withColumn(
            "margin", margin_of("rawPrediction")
        ).withColumn("prediction", F.when(F.col("margin") > 0, 1.0).otherwise(0.0))
        met = M.weighted_classification_metrics(M.confusion_counts(test))
        for name in ("accuracy", "precision", "recall", "f1"):
            rows.append((name, met[name]))
        rows.append(("auc", M.roc_auc(test, "label", "margin")))
        return rows
    finally:
        data.unpersist()


def classification_task(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.createDataFrame(classification_metrics_rows(spark, base_dir), "metric string, value double")


def classifier_row_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Margin, probability of label 1 and predicted class of every LIBSVM point.

    The logistic model is fitted on the training rows; holdout rows are scored too.
    """
    data, _ = _sparse_split(spark, base_dir)
    model = fit_logistic_vectors(data.where(F.col("split") == "train"), max_iter=100)
    scored = model.transform(data).withColumn("margin", margin_of("rawPrediction"))
    return scored.select(
        "line_id",
        "split",
        "label",
        "margin",
        (1.0 / (1.0 + F.exp(-F.col("margin")))).alias("probability"),
        F.when(F.col("margin") > 0, 1.0).otherwise(0.0).alias("prediction"),
    )


def point_model_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every weight of the regression and the logistic model of the LIBSVM points.

    ``feature`` is the position in the parsed vectors, NULL for the intercept.
    """
    data, size = _sparse_split(spark, base_dir)
    train = data.where(F.col("split") == "train")
    rows = []
    for name, fit in (("regression", fit_least_squares_vectors), ("classification", fit_logistic_vectors)):
        model = fit(train)
        rows.append((name, None, float(model.intercept)))
        rows += [(name, j, float(w)) for j, w in enumerate(model.coefficients.toArray()[:size])]
    data.unpersist()
    return spark.createDataFrame(rows, "model string, feature int, weight double")


def svm_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linear SVM (hinge loss, intercept, no penalty) scored on its training rows."""
    data, _ = _sparse_split(spark, base_dir)
    train = data.where(F.col("split") == "train")
    model = fit_svm_vectors(train)
    scored = model.transform(train).select("line_id", "label", margin_of().alias("margin"), "prediction")
    scored = checkpointed(scored)
    data.unpersist()
    return scored


# -- models on dense text points ---------------------------------------------

def _dense_task(spark: SparkSession, base_dir: str, fit) -> DataFrame:
    data = _dense_points(spark, base_dir).rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = data.count()
        if n == 0:
            return spark.createDataFrame([(0, None, None)], "rows long, training_error double, weights array<double>")
        model = fit(data)
        scored = classify(data, model)
        err = scored.agg(F.avg((F.col("prediction") != F.col("label")).cast("double"))).first()[0]
    finally:
        data.unpersist()
    return spark.createDataFrame([(n, err, model.weights)], "rows long, training_error double, weights array<double>")


def logistic_text_task(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic regression without intercept or penalty; training error and weights."""
    return _dense_task(spark, base_dir, lambda d: fit_logistic(d, fit_intercept=False, max_iter=1000, tol=1e-12))


def svm_text_task(spark: SparkSession, base_dir: str) -> DataFrame:
    """SVM: mean hinge loss + 0.005 ||w||^2 (penalty 0.01 with a half), no intercept, unscaled."""
    return _dense_task(spark, base_dir, fit_text_svm)


def fit_text_svm(data: DataFrame) -> LinearWeights:
    return fit_linear_svm(data, fit_intercept=False, reg_param=0.01, standardization=False, max_iter=300, tol=1e-9)


def folded_points(spark: SparkSession, base_dir: str, folds: int) -> DataFrame:
    """Dense points of both classes with the fold that their key's hash puts them in."""
    fold = F.floor(folds * key_unit_hash("line_id", "fold")).cast("int")
    rows = _dense_points(spark, base_dir).rows.where(F.col("label").isin(0.0, 1.0))
    return rows.select("line_id", "label", "features", array_to_vector("features").alias("vector"), fold.alias("fold"))


PENALTIES = (0.001, 0.01, 0.1, 1.0)


def classifier_penalty_choice(
    spark: SparkSession, base_dir: str, penalties: Sequence[float] = PENALTIES, folds: int = 5, model_path: str | None = None
) -> DataFrame:
    """Log loss and accuracy of a logistic classifier per penalty, by cross-validation.

    Every row is scored by the model that did not see its fold.  The model with the
    best penalty is then fitted on all rows and saved at ``model_path`` (by default a
    new folder of the checkpoint directory).
    """
    data = folded_points(spark, base_dir, folds).persist(StorageLevel.MEMORY_AND_DISK)
    schema = "penalty double, rows long, log_loss double, accuracy double, is_best boolean"
    try:
        present = [r[0] for r in data.select("fold").distinct().collect()]
        if len(present) < 2:
            return spark.createDataFrame([], schema)
        sign = 2 * F.col("label") - 1
        scores = []
        for p in penalties:
            margin = F.lit(None).cast("double")
            for i in present:
                model = fit_penalized_logistic(data.where(F.col("fold") != i), p, "vector")
                weights = LinearWeights(model.coefficients.toArray().tolist(), model.intercept)
                margin = F.when(F.col("fold") == i, weights.margin("features")).otherwise(margin)
            held_out = data.select("label", (sign * margin).alias("m"))
            # ln(1 + e^-m), written so that it cannot overflow.
            loss = F.log1p(F.exp(-F.abs("m"))) + F.greatest(-F.col("m"), F.lit(0.0))
            right = (F.col("m") > 0) | ((F.col("m") == 0) & (F.col("label") == 0))
            scores.append((p, *held_out.agg(F.count("*"), F.avg(loss), F.avg(right.cast("int"))).first()))
        best = min(scores, key=lambda s: (s[2], s[0]))[0]
        fit_penalized_logistic(data, best, "vector").save(model_path or scratch_path(spark, "dense-classifier"))
    finally:
        data.unpersist()
    return spark.createDataFrame([(*s, s[0] == best) for s in scores], schema)


DEFAULT_DENSE_WEIGHTS = tuple([1.0] * 8 + [-1.0] * 8)


def dense_points_eval(
    spark: SparkSession, base_dir: str, weights: Sequence[float] = DEFAULT_DENSE_WEIGHTS, intercept: float = 0.0
) -> DataFrame:
    """Metrics of a given linear classifier over all dense points."""
    scored = classify(_dense_points(spark, base_dir).rows, LinearWeights(list(weights), intercept))
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    met = M.weighted_classification_metrics(M.confusion_counts(scored))
    auc = M.roc_auc(scored, "label", "margin")
    scored.unpersist()
    rows = [("rows", float(met["rows"]))]
    for name in ("error_rate", "accuracy", "precision", "recall", "f1"):
        rows.append((name, met[name]))
    rows.append(("auc", auc))
    return spark.createDataFrame(rows, "metric string, value double")


def lpsa_regression_task(spark: SparkSession, base_dir: str, width: int = 8) -> DataFrame:
    """Least squares through the origin on comma-format points; in-sample MSE and weights."""
    parsed = _lpsa_points(spark, base_dir, width).rows
    cols = [f"x{i}" for i in range(width)]
    data = parsed.select("label", *[F.col("features")[i].alias(c) for i, c in enumerate(cols)])
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_least_squares(data, cols, "label", fit_intercept=False)
    if not model.fitted:
        data.unpersist()
        return spark.createDataFrame([(0, None, None)], "rows long, mse double, weights array<double>")
    met = M.regression_metrics_many(data, "label", {"m": (model.prediction(), None)})["m"]
    data.unpersist()
    return spark.createDataFrame([(model.train_rows, met["mse"], model.coefficients)], "rows long, mse double, weights array<double>")
