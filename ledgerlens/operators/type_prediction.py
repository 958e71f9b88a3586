"""Suggest an account type for accounts whose type is missing or unknown.

A multinomial naive Bayes model (``pyspark.ml``) is trained on accounts whose
type and class both exist. Its features are hashed tokens: prefixes of the
account code, up to the whole code, and the lower-cased words of the
description. Training is one distributed aggregation per class, so it
grows with the chart like any other aggregate. Prediction is a map over the
accounts that reports drop.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Hashed feature space: the model holds one weight per (type, feature), so keep it modest.
FEATURE_BITS = 16


def account_tokens(accounts: DataFrame) -> DataFrame:
    """Accounts with a ``tokens`` array built from code prefixes and name words."""
    code = F.coalesce(F.trim(F.col("account_code")), F.lit(""))
    lengths = F.filter(F.sequence(F.lit(0), F.length(code)), lambda n: n > 0)
    prefixes = F.transform(lengths, lambda n: F.concat(F.lit("c:"), F.substring(code, F.lit(1), n)))
    words = F.transform(
        F.filter(F.split(F.lower(F.coalesce(F.col("description"), F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != ""),
        lambda w: F.concat(F.lit("w:"), w),
    )
    return accounts.withColumn("tokens", F.concat(prefixes, words))


def _pipeline(labelled: DataFrame) -> Pipeline:
    """Type ids are indexed to 0..k-1 for the classifier and mapped back after."""
    indexer = StringIndexer(inputCol="type_label", outputCol="label", handleInvalid="keep").fit(labelled)
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << FEATURE_BITS)
    nb = NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0, modelType="multinomial")
    back = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=indexer.labels)
    return Pipeline(stages=[indexer, tf, nb, back])


def known_type_accounts(accounts: DataFrame, types: DataFrame, classes: DataFrame) -> DataFrame:
    """Accounts whose type and class exist, labelled by their type id."""
    valid = types.join(classes.select("class_id"), "class_id", "left_semi").select("type_id")
    return accounts.join(F.broadcast(valid), "type_id", "left_semi").withColumn("type_label", F.col("type_id").cast("string"))


def unknown_type_accounts(accounts: DataFrame, types: DataFrame, classes: DataFrame) -> DataFrame:
    """Accounts whose type is missing, or whose type's class is missing."""
    valid = types.join(classes.select("class_id"), "class_id", "left_semi").select("type_id")
    return accounts.join(F.broadcast(valid), "type_id", "left_anti")


def train_type_model(labelled: DataFrame) -> PipelineModel:
    tokens = account_tokens(labelled)
    return _pipeline(tokens).fit(tokens)


def predict_types(model: PipelineModel, accounts: DataFrame) -> DataFrame:
    """``account_id, type_id, predicted_type_id, confidence`` for ``accounts``."""
    scored = model.transform(account_tokens(accounts).withColumn("type_label", F.lit(None).cast("string")))
    probs = vector_to_array("probability")
    return scored.select(
        "account_id",
        "account_code",
        "description",
        "company_id",
        "type_id",
        F.col("predicted_label").cast("int").alias("predicted_type_id"),
        F.array_max(probs).alias("confidence"),
    )


def predict_account_type(accounts: DataFrame, types: DataFrame, classes: DataFrame) -> DataFrame:
    """Train on accounts with a usable type; suggest types for the others."""
    model = train_type_model(known_type_accounts(accounts, types, classes))
    return predict_types(model, unknown_type_accounts(accounts, types, classes))


__all__ = [
    "account_tokens",
    "known_type_accounts",
    "predict_account_type",
    "predict_types",
    "train_type_model",
    "unknown_type_accounts",
]
