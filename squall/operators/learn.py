"""Predict the official type of raw labels a curated map does not cover.

The curated map is the training set: its label text is the only input, its
type the target.  Labels are reduced to their normal form and described by
hashed character 2- to 4-grams and words (so typos, plurals, abbreviations
and suffixes share most features with the spelling they vary), weighted by
inverse document frequency, and a multinomial logistic regression is fitted
with Spark ML.  A fixed fifth of the spellings, chosen by a hash of the text,
is held out to measure accuracy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.functions.text import normal_form

HOLDOUT_BUCKETS = 5
HOLDOUT_BUCKET = 0


@dataclass
class LabelModel:
    model: PipelineModel
    holdout_accuracy: float | None
    n_train: int
    n_holdout: int


def holdout_flag(label: str = "evtype", seed: int = 42) -> F.Column:
    """True for the fixed fifth of spellings held out from training."""
    return F.pmod(F.xxhash64(F.col(label), F.lit(seed)), F.lit(HOLDOUT_BUCKETS)) == HOLDOUT_BUCKET


def _features(text: str) -> list:
    chars = RegexTokenizer(inputCol=text, outputCol="_chars", pattern="", gaps=True, toLowercase=False, minTokenLength=1)
    words = RegexTokenizer(inputCol=text, outputCol="_words", pattern="[^A-Z0-9]+", gaps=True, toLowercase=False)
    stages, vectors = [chars, words], []
    for n in (2, 3, 4):
        stages.append(NGram(n=n, inputCol="_chars", outputCol=f"_g{n}"))
    for col in ["_words", "_g2", "_g3", "_g4"]:
        stages.append(HashingTF(inputCol=col, outputCol=f"{col}_tf", numFeatures=1 << 12))
        vectors.append(f"{col}_tf")
    stages.append(VectorAssembler(inputCols=vectors, outputCol="_tf"))
    stages.append(IDF(inputCol="_tf", outputCol="features", minDocFreq=1))
    return stages


def _prepare(df: DataFrame, label: str) -> DataFrame:
    # Spaces mark word edges in the character n-grams.
    return df.withColumn("_text", F.concat(F.lit(" "), normal_form(label), F.lit(" ")))


def fit_label_model(training: DataFrame, label: str = "evtype", target: str = "event_type",
                    seed: int = 42, reg: float = 0.001, max_iter: int = 50) -> LabelModel:
    """Fit on the map minus the held-out fifth; report accuracy on that fifth."""
    data = _prepare(training.select(label, target).distinct(), label).withColumn("_hold", holdout_flag(label, seed))
    train = data.where(~F.col("_hold"))
    hold = data.where(F.col("_hold"))
    indexer = StringIndexer(inputCol=target, outputCol="label", stringOrderType="alphabetAsc", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                            regParam=reg, elasticNetParam=0.0, maxIter=max_iter, standardization=False)
    pipeline = Pipeline(stages=_features("_text") + [indexer, lr])
    model = pipeline.fit(train)
    scored = model.transform(hold)
    labels = model.stages[-2].labels
    named = IndexToString(inputCol="prediction", outputCol="_pred", labels=labels).transform(scored)
    stats = named.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_pred") == F.col(target)).alias("ok")).first()
    accuracy = (stats["ok"] / stats["n"]) if stats["n"] else None
    return LabelModel(model, accuracy, train.count(), stats["n"])


def predict_types(fitted: LabelModel, labels: DataFrame, label: str = "evtype") -> DataFrame:
    """``label, predicted_type, score`` (score: the model's probability of that type)."""
    scored = fitted.model.transform(_prepare(labels.select(label).distinct(), label))
    names = fitted.model.stages[-2].labels
    named = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=names).transform(scored)
    return named.select(
        label, "predicted_type", F.array_max(vector_to_array("probability")).cast("double").alias("score")
    )
