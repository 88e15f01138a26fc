"""Dislike classifier: which unreviewed messages would likely be disliked.

A logistic regression (Spark MLlib, trained with distributed L-BFGS) over
features the fact already holds: token counts, the error flag, the four
modality flags, hour of day and the billed model. Reviewed messages with a
negative rating are the positive class. Every unreviewed message is scored.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array

from chatcost import constants as C

NUMERIC = ["log_prompt_tokens", "log_completion_tokens", "is_error_f", "prompt_f", "upload_f",
           "answer_file_f", "answer_text_f", "hour_sin", "hour_cos"]


def message_features(fact: DataFrame) -> DataFrame:
    """Numeric feature columns of each fact row, plus the label for reviewed rows."""
    hour = F.hour("created_at").cast("double")
    return fact.select(
        "message_id", "model_id", "message_rating",
        F.log1p(F.col("prompt_tokens").cast("double")).alias("log_prompt_tokens"),
        F.log1p(F.col("completion_tokens").cast("double")).alias("log_completion_tokens"),
        F.col("is_error").cast("double").alias("is_error_f"),
        F.col("is_user_prompt").cast("double").alias("prompt_f"),
        F.col("is_user_uploaded_file").cast("double").alias("upload_f"),
        F.col("is_model_answer_file").cast("double").alias("answer_file_f"),
        F.col("is_model_answer_text").cast("double").alias("answer_text_f"),
        F.sin(hour * (2 * math.pi / 24)).alias("hour_sin"),
        F.cos(hour * (2 * math.pi / 24)).alias("hour_cos"),
        F.when(F.col("message_rating").isin(C.NEGATIVE_RATINGS), 1.0)
        .when(F.col("message_rating").isNotNull(), 0.0).alias("label"))


class DislikeModel:
    """The fitted feature encoders and regression."""

    def __init__(self, indexer, encoder, assembler, regression: LogisticRegressionModel):
        self.indexer, self.encoder, self.assembler, self.regression = indexer, encoder, assembler, regression

    def transform(self, features: DataFrame) -> DataFrame:
        x = self.assembler.transform(self.encoder.transform(self.indexer.transform(features)))
        return self.regression.transform(x)


def fit_dislike_model(features: DataFrame, reg_param: float = 0.01, max_iter: int = 50) -> DislikeModel:
    """Fit on rows with a label."""
    train = features.filter(F.col("label").isNotNull())
    indexer = StringIndexer(inputCol="model_id", outputCol="model_idx", handleInvalid="keep").fit(train)
    encoder = OneHotEncoder(inputCols=["model_idx"], outputCols=["model_vec"], handleInvalid="keep").fit(
        indexer.transform(train))
    assembler = VectorAssembler(inputCols=NUMERIC + ["model_vec"], outputCol="features")
    x = assembler.transform(encoder.transform(indexer.transform(train)))
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter)
    return DislikeModel(indexer, encoder, assembler, lr.fit(x))


def score_unreviewed(fact: DataFrame) -> DataFrame:
    """Train on reviewed messages, then score every unreviewed one."""
    feats = message_features(fact)
    model = fit_dislike_model(feats)
    scored = model.transform(feats.filter(F.col("label").isNull()))
    return scored.select("message_id", "model_id",
                         vector_to_array("probability")[1].alias("dislike_probability"))
