"""Fare models: least-squares fare on distance (m1) and on distance and
duration (m2), holdout evaluation, scenario pricing and a learning curve.

Cleaned trips are split 80/20 by a hash of ``trip_id``.  Fits and holdout
metrics are single-pass aggregates (see ``operators.linear``), so a fit over
any number of trips costs one scan plus a d x d solve on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timetext import parse_date_text
from ..operators.linear import LinearModel, Moments, errors_from_moments, fit_from_moments, fit_least_squares_many, grouped_moments
from ..operators.metrics import regression_metrics_many
from ..operators.sampling import sample_hash, split_label
from ..operators.tables import table_exists
from ..sources.tables import read_table, scratch_path
from .trips import clean_durations

M1_FEATURES = ["distance"]
M2_FEATURES = ["distance", "duration"]
SWEEP_FRACTIONS = tuple(round(0.1 * i, 1) for i in range(1, 11))

MODEL_COLUMNS = (
    "model string, train_rows long, test_rows long, intercept double, coef_distance double, "
    "coef_duration double, mse double, rmse double, mae double, r2 double"
)


def model_input(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned trips with duration and split, narrowed to what the models read."""
    return clean_durations(spark, base_dir).select(
        "trip_id", "distance", "duration", "fare", split_label("trip_id").alias("split")
    )


@dataclass
class FareModels:
    """Both fitted fare models with their holdout metrics."""

    m1: LinearModel
    m2: LinearModel
    metrics: dict[str, dict]


def fit_fare_models(spark: SparkSession, base_dir: str) -> FareModels:
    """Both models of the cleaned trips in a folder."""
    data = model_input(spark, base_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return fit_and_evaluate(data)
    finally:
        data.unpersist()


def fit_and_evaluate(data: DataFrame) -> FareModels:
    """Fit m1 and m2 on training trips in one pass; evaluate both on the holdout in another."""
    train = F.col("split") == "train"
    test = F.col("split") == "test"
    # m2 leaves out rows whose duration is unknown; m1 does not need it.
    has_duration = F.col("duration").isNotNull()
    models = fit_least_squares_many(
        data, {"m1": (M1_FEATURES, train), "m2": (M2_FEATURES, train & has_duration)}, "fare"
    )
    preds = {}
    if models["m1"].fitted:
        preds["m1"] = (models["m1"].prediction(), test)
    if models["m2"].fitted:
        preds["m2"] = (models["m2"].prediction(), test & has_duration)
    metrics = regression_metrics_many(data, "fare", preds) if preds else {}
    # Holdout sizes are reported even when a model could not be fitted.
    counts = data.agg(
        F.count_if(test).alias("t1"), F.count_if(test & has_duration).alias("t2")
    ).first()
    for name, key in (("m1", "t1"), ("m2", "t2")):
        metrics.setdefault(name, {"rows": counts[key], "mse": None, "rmse": None, "mae": None, "r2": None})
        metrics[name]["rows"] = counts[key]
    return FareModels(models["m1"], models["m2"], metrics)


def _model_row(model: LinearModel, metrics: dict) -> tuple:
    coef = dict(zip(model.features, model.coefficients))
    return (
        model.name, model.train_rows, metrics["rows"], model.intercept,
        coef.get("distance"), coef.get("duration"),
        metrics["mse"], metrics["rmse"], metrics["mae"], metrics["r2"],
    )


def fare_model_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """m1: fare ~ distance; weights and holdout error."""
    fm = fit_fare_models(spark, base_dir)
    return spark.createDataFrame([_model_row(fm.m1, fm.metrics["m1"])], MODEL_COLUMNS)


def fare_model_distance_duration(spark: SparkSession, base_dir: str, models_path: str | None = None) -> DataFrame:
    """m2: fare ~ distance + duration; weights and holdout error.

    The fitted models are kept at ``models_path`` (by default a new folder of the
    checkpoint directory), from where the pricing jobs can load them.
    """
    fm = fit_fare_models(spark, base_dir)
    save_models(spark, [fm.m1, fm.m2], models_path or scratch_path(spark, "fare-models"))
    return spark.createDataFrame([_model_row(fm.m2, fm.metrics["m2"])], MODEL_COLUMNS)


def fare_score_trips(
    spark: SparkSession, base_dir: str, intercept: float = 2.5, w_distance: float = 2.0, w_duration: float = 0.35
) -> DataFrame:
    """Prediction and residual per cleaned trip under a given linear fare model."""
    model = LinearModel("given", M2_FEATURES, intercept, [w_distance, w_duration], 0)
    pred = model.prediction()
    return clean_durations(spark, base_dir).select(
        "trip_id", pred.alias("prediction"), (F.col("fare") - pred).alias("residual")
    )


def price_scenarios(scenarios: DataFrame, m1: LinearModel | None, m2: LinearModel | None) -> DataFrame:
    """Fares of hypothetical trips under both models; an unfitted model is an error."""
    if m1 is None or m2 is None or not m1.fitted or not m2.fitted:
        raise ValueError("fare models must be fitted before pricing scenarios")
    return scenarios.select(
        "scenario_id",
        m1.prediction(["distance"]).alias("fare_m1"),
        m2.prediction(["distance", "duration"]).alias("fare_m2"),
    )


def compare_pairs(pairs: DataFrame, m2: LinearModel | None) -> DataFrame:
    """Both fares of each pair under m2 and which one is higher (exact comparison)."""
    if m2 is None or not m2.fitted:
        raise ValueError("fare model must be fitted before comparing trips")
    f1 = m2.prediction(["distance_1", "duration_1"])
    f2 = m2.prediction(["distance_2", "duration_2"])
    return pairs.select("pair_id", f1.alias("fare_1"), f2.alias("fare_2")).withColumn(
        "higher_fare",
        F.when(F.col("fare_1") > F.col("fare_2"), "trip1")
        .when(F.col("fare_1") < F.col("fare_2"), "trip2")
        .when(F.col("fare_1") == F.col("fare_2"), "equal"),
    )


COEFFICIENT_SCHEMA = "model string, term string, coefficient double, train_rows long"


def save_models(spark: SparkSession, models: list[LinearModel], path: str) -> None:
    """Keep fitted models as a small coefficient table at ``path`` (which must not exist yet)."""
    rows = []
    for m in models:
        rows.append((m.name, "intercept", m.intercept, m.train_rows))
        rows += [(m.name, f, w, m.train_rows) for f, w in zip(m.features, m.coefficients)]
    spark.createDataFrame(rows, COEFFICIENT_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(path)


def load_models(spark: SparkSession, path: str) -> dict[str, LinearModel]:
    """Models saved by ``save_models``, by name."""
    out: dict[str, LinearModel] = {}
    for r in spark.read.schema(COEFFICIENT_SCHEMA).parquet(path).collect():
        m = out.setdefault(r["model"], LinearModel(r["model"], [], None, [], r["train_rows"]))
        if r["term"] == "intercept":
            m.intercept = r["coefficient"]
        else:
            m.features.append(r["term"])
            m.coefficients.append(r["coefficient"])
    return out


def fitted_models(spark: SparkSession, base_dir: str, models_path: str | None = None) -> tuple[LinearModel, LinearModel]:
    """m1 and m2: loaded from ``models_path`` when saved there, else fitted once (and saved)."""
    if models_path is not None and table_exists(spark, models_path):
        saved = load_models(spark, models_path)
        return saved.get("m1"), saved.get("m2")
    fm = fit_fare_models(spark, base_dir)
    if models_path is not None:
        save_models(spark, [fm.m1, fm.m2], models_path)
    return fm.m1, fm.m2


def fare_scenario_prices(spark: SparkSession, base_dir: str, models_path: str | None = None) -> DataFrame:
    """Fares of the hypothetical trips under both fitted models."""
    m1, m2 = fitted_models(spark, base_dir, models_path)
    return price_scenarios(read_table(spark, base_dir, "fare_scenarios"), m1, m2)


def fare_pair_compare(spark: SparkSession, base_dir: str, models_path: str | None = None) -> DataFrame:
    """Both fares of each pair of hypothetical trips under m2, and which is higher."""
    _, m2 = fitted_models(spark, base_dir, models_path)
    return compare_pairs(read_table(spark, base_dir, "scenario_pairs"), m2)


def fare_fraction_sweep(spark: SparkSession, base_dir: str, fractions=SWEEP_FRACTIONS) -> DataFrame:
    """Learning curve of m1 and m2 over nested key-hashed samples.

    Trips are cleaned once.  Each trip falls in the smallest fraction whose
    sample holds it, so one grouped aggregate of column moments per
    (fraction bucket, split) describes every sample: the moments of the
    sample at fraction f are the merge of buckets up to f.  All fits and
    holdout errors come from those few rows.
    """
    fractions = [float(f) for f in fractions]
    h = F.col("h")
    bucket = None
    for i, f in enumerate(fractions):
        bucket = F.when(h < F.lit(f), F.lit(i)) if bucket is None else bucket.when(h < F.lit(f), F.lit(i))
    data = (
        model_input(spark, base_dir)
        .where(F.col("duration").isNotNull())
        .withColumn("h", sample_hash("trip_id"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    cols = ["distance", "duration", "fare"]
    try:
        # Every branch of the bucket reads the hash, so it is taken once and kept.
        groups = grouped_moments(data.withColumn("bucket", bucket).where(F.col("bucket").isNotNull()), ["bucket", "split"], cols)
    finally:
        data.unpersist()
    train = Moments.empty(3)
    test = Moments.empty(3)
    rows = []
    for i, f in enumerate(fractions):
        tr = groups.get((i, "train"), Moments.empty(3))
        te = groups.get((i, "test"), Moments.empty(3))
        train, test = train.merge(tr), test.merge(te)
        sample_rows = train.n + test.n
        for model, idx, feats in (("m1", [0, 2], M1_FEATURES), ("m2", [0, 1, 2], M2_FEATURES)):
            fitted = fit_from_moments(train.select(idx), feats, model)
            err = errors_from_moments(test.select(idx), fitted)
            rows.append((f, model, sample_rows, train.n, test.n, err["rmse"], err["r2"]))
    return spark.createDataFrame(
        rows, "fraction double, model string, sample_rows long, train_rows long, test_rows long, rmse double, r2 double"
    )


def fare_model_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signed, unscaled weights of both fitted fare models, one row per term.

    The intercept is reported as the term ``intercept``; features follow in
    model order.
    """
    fm = fit_fare_models(spark, base_dir)
    rows = []
    for model in (fm.m1, fm.m2):
        rows.append((model.name, "intercept", model.intercept))
        rows += [(model.name, f, w) for f, w in zip(model.features, model.coefficients)]
    return spark.createDataFrame(rows, "model string, term string, coefficient double")


EARLIER_TRIPS = 30


def fare_backtest_monthly(spark: SparkSession, base_dir: str, earlier_trips: int = EARLIER_TRIPS) -> DataFrame:
    """Error of both models on each month's trips when fitted on all earlier months.

    Months with fewer than ``earlier_trips`` trips before them are left out.  The
    moments of each month are merged in order, so all fits take one grouped pass;
    a second pass scores every trip with the models of its month.
    """
    data = (
        clean_durations(spark, base_dir, ["pickup_date"])
        .where(F.col("duration").isNotNull())
        .select(F.trunc(parse_date_text("pickup_date"), "month").alias("month"), "distance", "duration", "fare")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    months = grouped_moments(data, ["month"], ["distance", "duration", "fare"])
    earlier, fits = Moments.empty(3), []
    for (month,), moments in sorted(months.items()):
        if earlier.n >= earlier_trips:
            for model, idx, features in (("m1", [0, 2], M1_FEATURES), ("m2", [0, 1, 2], M2_FEATURES)):
                fit = fit_from_moments(earlier.select(idx), features, model)
                fits.append((month, model, earlier.n, fit.intercept, fit.coefficients[0], (fit.coefficients + [0.0])[1]))
        earlier = earlier.merge(moments)
    models = spark.createDataFrame(
        fits, "month date, model string, train_rows long, b double, w_distance double, w_duration double"
    )
    error = F.col("fare") - (F.col("b") + F.col("w_distance") * F.col("distance") + F.col("w_duration") * F.col("duration"))
    return (
        data.join(models, "month")
        .withColumn("error", error)
        .groupBy("month", "model", "train_rows")
        .agg(
            F.count("*").alias("test_rows"),
            F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
            F.avg(F.abs("error")).alias("mae"),
            F.var_pop("fare").alias("spread"),
        )
        .withColumn("r2", F.when(F.col("spread") > 0, 1 - F.col("rmse") * F.col("rmse") / F.col("spread")))
        .drop("spread")
    )
