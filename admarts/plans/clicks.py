"""Predicting which impressions get clicked from the traffic they belong to."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admarts.operators.dedup import survivors
from admarts.plans.inputs import cleaned_events, cleaned_impressions
from admarts.session import work_dir
from admarts.sources.storage import save_table

TRAITS = ("site_id", "hardware", "osName", "model", "mm_dma", "utmtr", "fc_imp_chk", "fc_time_chk")
LAST_TRAINING_DATE = "2021-08-02"


def with_clicks(kept: DataFrame, events: DataFrame, tag: str = "fclick") -> DataFrame:
    """Surviving impressions with a user and a date, and whether the user ever clicked."""
    clicks = events.where(F.col("tag") == tag).select("uid", F.lit(True).alias("clicked")).distinct()
    known = kept.where("uid is not null and reg_date is not null")
    return known.join(clicks, "uid", "left").withColumn("clicked", F.coalesce("clicked", F.lit(False)))


def predict_clicks(train: DataFrame, later: DataFrame, traits: Sequence[str] = TRAITS, penalty: float = 5.0) -> DataFrame:
    """``later`` with ``click_probability``, by logistic regression on ``train``.

    Every value of every trait has a weight, NULL included; values not seen
    in training weigh nothing.  ``penalty`` times the squared weights is added
    to the summed log loss.  If all of ``train`` agrees on ``clicked``, so do
    the predictions; without training rows they are NULL.  The model holds one
    number per distinct value.
    """
    rows, clicked = train.agg(F.count(F.lit(1)), F.count_if("clicked")).first()
    if clicked in (0, rows):
        certain = F.lit(float(clicked > 0) if rows else None).cast("double")
        return later.withColumn("click_probability", certain)
    # A leading mark keeps the text "null" apart from NULL, which gets a weight too.
    values = {f"{t} value": F.coalesce(F.concat(F.lit("="), F.col(t).cast("string")), F.lit("null")) for t in traits}
    names = [list(values), [f"{t} number" for t in traits], [f"{t} flags" for t in traits]]
    # Spark averages the loss and halves the penalty.
    regression = LogisticRegression(
        labelCol="label", featuresCol="flags", regParam=2 * penalty / rows, standardization=False, tol=1e-8, maxIter=1000
    )
    stages = [
        StringIndexer(inputCols=names[0], outputCols=names[1], handleInvalid="keep"),
        OneHotEncoder(inputCols=names[1], outputCols=names[2], dropLast=False),
        VectorAssembler(inputCols=names[2], outputCol="flags"),
        regression,
    ]
    model = Pipeline(stages=stages).fit(train.withColumns(values).withColumn("label", F.col("clicked").cast("double")))
    # A fitted model holds its session, which tasks cannot always be sent: they look up its weights instead.
    weights, at = model.stages[-1].coefficients.toArray().tolist(), 0
    scored, score = later.withColumns(values), F.lit(model.stages[-1].intercept)
    for name, known in zip(values, model.stages[0].labelsArray):
        looked_up = later.sparkSession.createDataFrame(list(zip(known, weights[at:])), f"`{name}` string, `{name} weight` double")
        scored = scored.join(F.broadcast(looked_up), name, "left")
        score += F.coalesce(F.col(f"{name} weight"), F.lit(0.0))
        # Each trait ends with a flag for values not seen in training.
        at += len(known) + 1
    return scored.select(*[F.col(f"`{c}`") for c in later.columns], (1 / (1 + F.exp(-score))).alias("click_probability"))


def click_prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each impression after the training dates is to be clicked."""
    labelled = with_clicks(survivors(cleaned_impressions(spark, data_dir)), cleaned_events(spark, data_dir))
    labelled = labelled.select("uid", "reg_date", "clicked", *TRAITS)
    # Training reads the rows many times, so they are stored once.
    path = work_dir(spark, "clicks")
    save_table(labelled, path)
    stored = spark.read.schema(labelled.schema).parquet(path)
    past = F.col("reg_date") <= F.lit(LAST_TRAINING_DATE).cast("date")
    return predict_clicks(stored.where(past), stored.where(~past)).select("uid", "reg_date", "clicked", "click_probability")
