"""Document quality as a ranking learned from preferences (Bradley-Terry).

A good and a poor labelled document are a preference.  The chance
that one document beats another is the logistic function of the difference of
their utilities, and a utility is linear in features of the text alone, so the
weights come from a logistic regression without intercept on feature
differences.  Every labelled document is in at least one.  The threshold is a quantile of the utilities: as large a share of
the labelled documents lies below it as is labelled poor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.functions.hashing import key_unit_hash
from tablelearn.llm.columns import unused_name
from tablelearn.operators.quantiles import exact_quantiles
from tablelearn.sources.tables import checkpointed

SYMBOLS = b"!|*$%&#@<>{}[]=_~^+\\/"
RIVALS = 4
GROUP_ROWS = 2000


@dataclass(frozen=True)
class QualityModel:
    weights: tuple[float, ...]
    cut: float
    """The utility at which a document is as good as the threshold."""


def text_features(text: str) -> list[float]:
    """Shares of letters, capitals, digits and symbols, and how varied words and lines are."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    count = np.bincount(data, minlength=256)
    size = max(1, len(data))
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    capitals, small = count[65:91].sum(), count[97:123].sum()
    shares = [
        capitals / max(1, capitals + small),
        count[48:58].sum() / size,
        *(count[symbol] / size for symbol in SYMBOLS),
        count[list(b".,;:?")].sum() / n,
        sum(map(eq, words, words[1:])) / n,
        1 - len(set(lines)) / len(lines),
    ]
    # A root makes a small share of symbols count against none at all.
    return [
        *(math.sqrt(x) for x in shares),
        math.log1p(n),
        math.log1p(n / len(lines)),
        math.log(max(1, len(set(words)))) / math.log(n + 1),
        sum(map(len, words)) / n / 10,
    ]


def with_features(documents: DataFrame, name: str = "features") -> DataFrame:
    @F.arrow_udf("array<double>")
    def features(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([text_features(text.as_py() or "") for text in batch], pa.list_(pa.float64()))

    return documents.withColumn(name, features(F.col("text").cast("string")))


def preferences(rated: DataFrame, fewer: int, groups: int) -> DataFrame:
    """(doc_id, x, rival_id, y, i): documents labelled ``fewer`` with rivals of the other label.

    Documents are dealt to ``groups`` by the hash of their doc_id and meet rivals of their
    own group: each has at least ``RIVALS``, and as many as it takes for every rival to be met.
    """
    group = F.floor(key_unit_hash("doc_id", "group") * groups).alias("group")
    in_turn = Window.partitionBy("group", "quality").orderBy(key_unit_hash("doc_id", "order"), "doc_id")
    turn = rated.select("*", group).withColumn("turn", F.row_number().over(in_turn) - 1)
    is_few = F.col("quality") == fewer
    sizes = turn.groupBy("group").agg(F.count_if(is_few).alias("few"), F.count_if(~is_few).alias("many"))
    rivals = F.greatest(F.lit(RIVALS), F.ceil(F.col("many") / F.col("few"))).cast("int")
    left = turn.where(is_few).join(sizes.where("many > 0"), "group").withColumn("rivals", rivals)
    left = left.select("group", "doc_id", F.col("features").alias("x"), "turn", "rivals", "many", F.explode(F.sequence(F.lit(0), F.col("rivals") - 1)).alias("i"))
    left = left.withColumn("turn", ((F.col("turn").cast("long") * F.col("rivals") + F.col("i")) % F.col("many")).cast("int"))
    right = turn.where(~is_few).select("group", "turn", F.col("doc_id").alias("rival_id"), F.col("features").alias("y"))
    return left.join(right, ["group", "turn"]).select("doc_id", "x", "rival_id", "y", "i")


def fit_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from all ``labels`` (doc_id, quality 1 or 0) of ``documents`` (doc_id, text).

    Rows with null ids or labels are ignored; a doc_id with different labels counts
    as poor.  Without both kinds of label every document gets the same score, above
    the threshold.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    # Features are far smaller than texts, so they are what a join may have to shuffle.
    labelled = with_features(documents.select("doc_id", "text")).drop("text").join(known, "doc_id")
    rated = checkpointed(labelled.select("doc_id", "quality", "features"))
    counts = {x["quality"]: x["n"] for x in rated.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    if len(counts) < 2:
        return QualityModel((), -1.0)
    fewer = min((0, 1), key=counts.get)
    # Half of the preferences are stated the other way round, so that both outcomes occur.
    sign = F.when(F.col("i") % 2 == 0, 1.0).otherwise(-1.0)
    pairs = preferences(rated, fewer, max(1, counts[fewer] // GROUP_ROWS)).select(
        array_to_vector(F.zip_with("x", "y", lambda x, y: (x - y) * sign)).alias("features"),
        (sign * (1 if fewer else -1) > 0).cast("double").alias("label"),
    )
    fitted = LogisticRegression(fitIntercept=False, regParam=1e-4, maxIter=100).fit(pairs)
    weights = tuple(fitted.coefficients.toArray().tolist())
    total = counts[0] + counts[1]
    # The cut lies between the last utility of the poor share and the next.
    shares = [(counts[0] - 0.5) / total, (counts[0] + 0.5) / total]
    found = exact_quantiles(rated.select(utility("features", weights).alias("utility")), ["utility"], shares)
    last, after = (found["utility", p] for p in shares)
    return QualityModel(weights, last + (after - last) * (1 - counts[0] / total))


def utility(features: str, weights: tuple[float, ...]):
    products = F.zip_with(features, F.array(*map(F.lit, weights)), lambda x, w: x * w)
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)


def with_quality(documents: DataFrame, model: QualityModel, threshold: float, name: str = "score") -> DataFrame:
    """Add each document's score between 0 and 1; from ``threshold`` on it passes.

    The score is the chance of beating a document at the model's cut, with the
    odds shifted so that the cut itself scores ``threshold``.  Only ``text``
    matters; a null text counts as empty.  Other columns stay.
    """
    odds = math.log(threshold / (1 - threshold))
    if not model.weights:
        return documents.withColumn(name, F.lit((1 + threshold) / 2))
    features = unused_name(documents, "_features")
    rated = with_features(documents, features)
    lead = utility(features, model.weights) - F.lit(model.cut)
    score = F.when(lead >= 0, F.greatest(F.lit(threshold), 1 / (1 + F.exp(-lead - odds)))).otherwise(1 / (1 + F.exp(-lead - odds)))
    return rated.withColumn(name, score).drop(features)
