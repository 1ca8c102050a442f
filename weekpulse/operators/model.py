"""Predicting, at registration, whether a new user becomes a next-week user.

Features use only what is known when the user registers: the cleaned channel
and client operating system of the first registration, its UTC weekday and
hour, whether the client sent version details, and whether the id had already
loaded the app before registering. The label is ``app_loaded_status``.

Training uses past cohorts, scoring later ones: registration weeks before a
cut-off (by default the 80th percentile of registration weeks) train a Spark ML
logistic regression, and the users of the later weeks are scored. Both
feature building and fitting are distributed; only the model's coefficients
live on the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekpulse.functions.calendar import iso_weekday, utc_hour
from weekpulse.functions.labels import clean_label
from weekpulse.operators.retention import usable, user_next_week_status

CATEGORICAL = ("channel", "os_family")
CYCLIC = ("weekday", "hour")


def registration_features(registrations: DataFrame, app_loads: DataFrame) -> DataFrame:
    """One row per registered user: features at the first registration and the label."""
    rows = usable(registrations).select(
        "initiator_id",
        "time",
        clean_label("channel").alias("channel"),
        clean_label(F.split(F.col("client.os"), " ").getItem(0)).alias("os_family"),
        F.col("client").isNotNull().alias("has_client"),
    )
    first = F.min(F.struct("time", F.col("channel").isNull().alias("m"), "channel", "os_family", "has_client"))
    at_registration = rows.groupBy("initiator_id").agg(first.alias("f")).select(
        "initiator_id",
        F.coalesce(F.col("f.channel"), F.lit("none")).alias("channel"),
        F.coalesce(F.col("f.os_family"), F.lit("none")).alias("os_family"),
        F.col("f.has_client").cast("double").alias("has_client"),
    )
    statuses = user_next_week_status(registrations, app_loads).select(
        "initiator_id",
        "registered_week",
        (iso_weekday("first_registered") - 1).alias("weekday"),
        utc_hour("first_registered").alias("hour"),
        F.coalesce(F.col("first_loaded") < F.col("first_registered"), F.lit(False)).cast("double").alias(
            "loaded_before"
        ),
        F.col("app_loaded_status").cast("double").alias("label"),
    )
    return statuses.join(at_registration, "initiator_id")


def _pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORICAL] + list(CYCLIC),
        outputCols=[f"{c}_vec" for c in CATEGORICAL] + [f"{c}_vec" for c in CYCLIC],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in (*CATEGORICAL, *CYCLIC)] + ["has_client", "loaded_before"],
        outputCol="features",
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def train_and_score(features: DataFrame, cutoff_quantile: float = 0.8) -> tuple[DataFrame, float | None]:
    """Fit on cohorts before the cut-off week, score the rest; returns (scores, held-out ROC AUC).

    Scores are ``initiator_id``, ``registered_week``, ``app_loaded_status`` and
    ``probability`` (of becoming a next-week user). The AUC is None when the
    held-out users have a single label.
    """
    week_day = F.datediff(F.col("registered_week"), F.lit("1970-01-05"))
    cutoff = features.agg(F.percentile_approx(week_day, cutoff_quantile)).first()[0]
    if cutoff is None:
        empty = features.select("initiator_id", "registered_week", F.col("label").cast("int").alias("app_loaded_status"))
        return empty.withColumn("probability", F.lit(None).cast("double")), None
    train = features.filter(week_day < cutoff).persist(StorageLevel.MEMORY_AND_DISK)
    test = features.filter(week_day >= cutoff)
    if not train.head(1):
        train.unpersist()
        unscored = test.select("initiator_id", "registered_week", F.col("label").cast("int").alias("app_loaded_status"))
        return unscored.withColumn("probability", F.lit(None).cast("double")), None
    try:
        fitted = _pipeline().fit(train)
    finally:
        train.unpersist()
    scored = fitted.transform(test)
    labels = [r[0] for r in test.select("label").distinct().limit(2).collect()]
    auc = (
        BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
        if len(labels) == 2
        else None
    )
    out = scored.select(
        "initiator_id",
        "registered_week",
        F.col("label").cast("int").alias("app_loaded_status"),
        vector_to_array("probability").getItem(1).alias("probability"),
    )
    return out, auc


def next_week_return_scores(registrations: DataFrame, app_loads: DataFrame) -> DataFrame:
    """Scores of the later cohorts' users from a model fitted on the earlier cohorts."""
    scores, _ = train_and_score(registration_features(registrations, app_loads))
    return scores

