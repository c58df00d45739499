"""Predicting a return line's reason and filling the missing ones.

A multinomial logistic regression learns the normalised reason code from the
line's product, sales type, return warehouse, the product's shippable flag
and the size and sign of the credit.  Categorical values are hashed into a
fixed number of features, so the model's size does not grow with the
catalogue; training is Spark ML's distributed optimiser over the labelled
lines, and scoring is a map over all lines.

A reason that is NULL or blank counts as missing.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import is_blank
from ..sources import Tables, normalise_code

HASHED_FEATURES = 1 << 16
CATEGORICAL = ["product_id", "sales_type_id", "return_warehouse", "shippable_code"]
NUMERIC = ["credit_size", "credit_negative", "credit_missing"]
LINE_KEY = ["company", "branch", "return_id", "return_line_no"]


def reason_features(t: Tables) -> DataFrame:
    """Return lines with the model's input columns and `reason_code` (NULL when missing)."""
    rl = t["return_line"]
    shippable = t["product"].select("company", "product_id", "shippable").distinct()
    rows = rl.join(shippable, ["company", "product_id"], "left")
    reason = normalise_code("reason")
    credit = F.col("credit").cast("double")
    return rows.select(
        *LINE_KEY, "product_id", "sales_type_id", "return_warehouse",
        F.coalesce(F.col("shippable").cast("string"), F.lit("none")).alias("shippable_code"),
        F.log1p(F.abs(F.coalesce(credit, F.lit(0.0)))).alias("credit_size"),
        F.when(credit < 0, 1.0).otherwise(0.0).alias("credit_negative"),
        F.when(credit.isNull(), 1.0).otherwise(0.0).alias("credit_missing"),
        F.when(F.col("reason").isNull() | is_blank("reason"), F.lit(None).cast("string"))
        .otherwise(reason).alias("reason_code"))


def reason_pipeline(max_iter: int = 50, reg_param: float = 0.03) -> Pipeline:
    labels = StringIndexer(inputCol="reason_code", outputCol="label", handleInvalid="skip")
    hasher = FeatureHasher(inputCols=CATEGORICAL + NUMERIC, categoricalCols=CATEGORICAL,
                           outputCol="features", numFeatures=HASHED_FEATURES)
    model = LogisticRegression(family="multinomial", maxIter=max_iter, regParam=reg_param,
                               featuresCol="features", labelCol="label")
    return Pipeline(stages=[labels, hasher, model])


def fit_reason_model(labelled: DataFrame, **params) -> PipelineModel:
    """Fit on rows whose `reason_code` is known."""
    return reason_pipeline(**params).fit(labelled.where(F.col("reason_code").isNotNull()))


def predict_reasons(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add `predicted_reason` and its probability `confidence` to feature rows."""
    names = model.stages[0].labels
    # The label indexer is needed only for training; scoring skips it so that
    # lines without a reason are kept.
    scored = PipelineModel(model.stages[1:]).transform(rows)
    decode = IndexToString(inputCol="prediction", outputCol="predicted_reason", labels=names)
    return (decode.transform(scored)
            .withColumn("confidence", F.array_max(vector_to_array("probability"))))


def held_out_accuracy(rows: DataFrame, test_share: float = 0.2, seed: int = 7,
                      **params) -> tuple[float, float]:
    """Accuracy on a random held-out part of the labelled rows, and the baseline.

    The baseline is the accuracy of always answering the most frequent reason
    of the training part, measured on the same held-out rows.
    """
    labelled = rows.where(F.col("reason_code").isNotNull())
    train, test = labelled.randomSplit([1 - test_share, test_share], seed)
    majority = (train.groupBy("reason_code").count()
                .orderBy(F.col("count").desc(), F.col("reason_code")).first()["reason_code"])
    scored = predict_reasons(fit_reason_model(train, **params), test)
    row = scored.agg(
        F.avg((F.col("predicted_reason") == F.col("reason_code")).cast("double")).alias("model"),
        F.avg((F.col("reason_code") == F.lit(majority)).cast("double")).alias("baseline")).first()
    return row["model"], row["baseline"]


def return_reason_classifier(t: Tables, **params) -> DataFrame:
    """Every return line with its reason, the model's prediction and the filled reason."""
    rows = reason_features(t)
    model = fit_reason_model(rows, **params)
    scored = predict_reasons(model, rows)
    return scored.select(
        *LINE_KEY, "product_id", F.col("reason_code").alias("reason"), "predicted_reason",
        "confidence",
        F.coalesce(F.col("reason_code"), F.col("predicted_reason")).alias("filled_reason"),
        F.col("reason_code").isNull().alias("reason_was_missing"))
