"""Predicting a missing industry from the rest of a layoff row.

A multinomial naive Bayes model (Spark ML) is trained on cleaned rows whose
industry is known.  Features are hashed tokens: the words of the company
name (case and accents folded), plus location, country and stage as whole
values.  Company names often carry their trade ('... Logistics', '... Bank'),
and the other fields shift the odds.  Training and prediction are ordinary
distributed Spark ML jobs; nothing is collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from rollcall.functions.fold import folded

NUM_FEATURES = 1 << 15


def with_tokens(df: DataFrame) -> DataFrame:
    df = df.withColumn("__folded", folded(F.coalesce(F.col("company"), lit(""))))
    words = F.split(F.regexp_replace(F.col("__folded"), r"[^\p{L}\p{N}]+", " "), " ")
    words = F.filter(words, lambda w: F.length(w) > 0)
    words = F.transform(words, lambda w: F.concat(lit("w:"), w))
    fields = F.array(
        F.concat(lit("loc:"), F.coalesce(F.col("location"), lit(""))),
        F.concat(lit("cty:"), F.coalesce(F.col("country"), lit(""))),
        F.concat(lit("stg:"), F.coalesce(F.col("stage"), lit(""))),
    )
    return df.withColumn("__tokens", F.concat(words, fields)).drop("__folded")


def _featurizer() -> HashingTF:
    return HashingTF(inputCol="__tokens", outputCol="__features", numFeatures=NUM_FEATURES)


def train(labelled: DataFrame, smoothing: float = 1.0) -> PipelineModel:
    """Fit label indexing and the classifier on rows with a known industry."""
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="industry", outputCol="__label"),
            _featurizer(),
            NaiveBayes(featuresCol="__features", labelCol="__label", smoothing=smoothing, modelType="multinomial",
                       predictionCol="__prediction", probabilityCol="__probability", rawPredictionCol="__raw"),
        ]
    )
    return pipeline.fit(with_tokens(labelled.where(F.col("industry").isNotNull())))


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``predicted_industry`` and the model's ``confidence``.

    Only the featurizer and the classifier are applied: the label indexer
    would drop rows whose industry is unknown, which are the ones to predict.
    """
    indexer, classifier = model.stages[0], model.stages[2]
    scored = classifier.transform(_featurizer().transform(with_tokens(rows)))
    to_name = IndexToString(inputCol="__prediction", outputCol="predicted_industry", labels=indexer.labelsArray[0])
    out = to_name.transform(scored)
    confidence = F.array_max(vector_to_array(F.col("__probability")))
    return out.select(*rows.columns, "predicted_industry", confidence.alias("confidence"))


def impute_industry(cleaned: DataFrame) -> DataFrame:
    """Rows of ``cleaned`` whose industry is NULL, with a prediction learned from the rest."""
    model = train(cleaned)
    return predict(model, cleaned.where(F.col("industry").isNull()))
