"""Language identification of titles.

A multinomial naive Bayes model over hashed character trigrams and words,
trained and applied with Spark MLlib. Training is a distributed aggregation;
the fitted model is a fixed-size matrix (features x languages), so applying
it needs no join with the training data. A blank title gets ('', 0.0).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.text import strip_ws
from feedloom.operators.topics import bind

NUM_FEATURES = 1 << 16


def tokens(text: Column) -> Column:
    """Character trigrams of ' text ' (lower-cased) plus 'w:'-prefixed words."""
    padded = F.concat(F.lit(" "), F.lower(strip_ws(text)), F.lit(" "))
    grams = F.when(F.length(padded) >= 3, bind(padded, lambda s: F.transform(
        F.sequence(F.lit(1), F.length(s) - 2), lambda i: F.substring(s, i, 3))))
    ws = F.transform(F.split(F.lower(strip_ws(text)), r"[^\p{L}\p{N}]+"),
                     lambda w: F.concat(F.lit("w:"), w))
    return F.concat(F.coalesce(grams, F.array().cast("array<string>")),
                    F.filter(ws, lambda w: w != "w:"))


def train_language_model(samples: DataFrame, text_col: str = "text",
                         label_col: str = "lang") -> PipelineModel:
    """Fit the identifier on labelled texts (blank texts are skipped)."""
    data = (samples.filter(strip_ws(F.col(text_col)) != "")
            .select(tokens(F.col(text_col)).alias("tokens"), F.col(label_col).alias("lang")))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="lang", outputCol="label", stringOrderType="alphabetAsc"),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=0.5,
                   modelType="multinomial"),
    ])
    return pipeline.fit(data)


def detect_language(df: DataFrame, model: PipelineModel | None, text_col: str = "title") -> DataFrame:
    """Add ``lang`` (top label, no threshold) and ``lang_score`` (its probability).

    Judged on ``text_col`` only. A text that is blank after stripping gets
    lang '' and lang_score 0.0. A missing model is an error.
    """
    if model is None:
        raise ValueError("language detection needs a trained model")
    labels = model.stages[0].labels
    blank = strip_ws(F.coalesce(F.col(text_col), F.lit(""))) == ""
    scorer = PipelineModel(stages=model.stages[1:])
    scored = scorer.transform(df.withColumn("tokens", F.when(blank, F.array().cast("array<string>"))
                                           .otherwise(tokens(F.col(text_col)))))
    probs = vector_to_array(F.col("probability"))
    label_arr = F.array(*[F.lit(x) for x in labels])
    lang = F.element_at(label_arr, F.col("prediction").cast("int") + 1)
    out = scored.withColumn("lang", F.when(blank, F.lit("")).otherwise(lang)) \
                .withColumn("lang_score", F.when(blank, F.lit(0.0)).otherwise(F.array_max(probs)))
    return out.drop("tokens", "features", "rawPrediction", "probability", "prediction", "label")


class LanguageModel(Protocol):
    """Any language identifier a user brings along."""

    def predict(self, text: str) -> tuple[str | None, float]:
        """The best label, with or without a leading ``__label__``, and its score."""


def tag_with_model(df: DataFrame, path: str | None, load: Callable[[str], LanguageModel],
                   text_col: str = "title") -> DataFrame:
    """Add ``lang`` and ``lang_score`` from a user's own model file.

    ``load`` is called with the path in each task, which must be able to read it; the model is
    then asked once for each text, stripped of outer white space. A blank text, or one for
    which the model has no label, gets lang '' and lang_score 0.0. A missing path is an error
    before anything is read.
    """
    if not path:
        raise ValueError("language detection needs the path of a model")

    def answer(model: LanguageModel, text: str | None) -> tuple[str, float]:
        label, score = model.predict(text.strip()) if text and text.strip() else (None, 0.0)
        return (label.removeprefix("__label__"), float(score)) if label else ("", 0.0)

    def tag(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = load(path)
        for texts in batches:
            yield pd.DataFrame([answer(model, t) for t in texts], columns=["lang", "lang_score"])

    # Deterministic in fact; marked otherwise so the optimizer never asks twice.
    udf = F.pandas_udf(tag, "lang string, lang_score double").asNondeterministic()
    tagged = df.drop("lang", "lang_score").withColumn("_answer", udf(F.col(text_col)))
    return tagged.select("*", "_answer.lang", "_answer.lang_score").drop("_answer")
