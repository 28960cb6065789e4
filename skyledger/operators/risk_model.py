"""Delay-risk model: the chance that a flight arrives 15 or more minutes late.

A regularised logistic regression (Spark MLlib, distributed L-BFGS) over one-hot
encoded airline, route, month, weekday and scheduled hour, plus the airline by
hour cross. A null input is its own category, and a category unseen in training
falls into the encoder's extra slot. Training and scoring are Spark jobs; only
the category vocabularies reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ["Reporting_Airline", "Route", "Month", "DayOfWeek", "ScheduledDepHour"]
CROSSES = [("Reporting_Airline", "ScheduledDepHour")]
TEST_FROM = "2024-11-01"
NULL_CATEGORY = "<null>"


def _category(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(NULL_CATEGORY))


def model_rows(analysis: DataFrame, test_from: str = TEST_FROM) -> DataFrame:
    """Labelled rows with categorical inputs as text and a train/test flag."""
    rows = analysis.where(F.col("ArrDel15").isin(0.0, 1.0))
    cats = {c: _category(c) for c in FEATURES}
    for a, b in CROSSES:
        cats[f"{a}_x_{b}"] = F.concat_ws("|", _category(a), _category(b))
    return rows.select(
        "row_id",
        F.col("ArrDel15").alias("label"),
        (F.col("FlightDate").isNotNull() & (F.col("FlightDate") >= F.lit(test_from).cast("date"))).alias("is_test"),
        *[v.alias(f"cat_{k}") for k, v in cats.items()],
    )


def _pipeline(columns: list[str], reg_param: float) -> Pipeline:
    indexer = StringIndexer(inputCols=columns, outputCols=[f"{c}_i" for c in columns], handleInvalid="keep")
    encoder = OneHotEncoder(
        inputCols=[f"{c}_i" for c in columns], outputCols=[f"{c}_v" for c in columns],
        handleInvalid="keep", dropLast=False,
    )
    assembler = VectorAssembler(inputCols=[f"{c}_v" for c in columns], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                            elasticNetParam=0.0, maxIter=100, standardization=False)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


@dataclass
class RiskModel:
    model: PipelineModel
    columns: list[str]

    def predict(self, rows: DataFrame) -> DataFrame:
        scored = self.model.transform(rows)
        return scored.select("row_id", vector_to_array("probability")[1].alias("p_delay"))


def train(rows: DataFrame, reg_param: float = 1e-3) -> RiskModel:
    columns = [c for c in rows.columns if c.startswith("cat_")]
    model = _pipeline(columns, reg_param).fit(rows.where(~F.col("is_test")))
    return RiskModel(model, columns)


def log_loss(predictions: DataFrame, labels: DataFrame) -> float | None:
    """Mean log loss of ``p_delay`` against ``label`` (joined on row id)."""
    eps = 1e-15
    p = F.least(F.greatest(F.col("p_delay"), F.lit(eps)), F.lit(1 - eps))
    loss = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))
    value = predictions.join(labels.select("row_id", "label"), "row_id").agg(F.avg(loss)).first()[0]
    return None if value is None or math.isnan(value) else float(value)


def baseline_predictions(rows: DataFrame) -> DataFrame:
    """Smoothed delay rate of the row's (airline, hour) in training; overall rate if unseen."""
    key = "cat_Reporting_Airline_x_ScheduledDepHour"
    train_rows = rows.where(~F.col("is_test"))
    per_key = train_rows.groupBy(key).agg(
        ((F.sum("label") + 1) / (F.count(F.lit(1)) + 2)).alias("p_key")
    )
    overall = train_rows.agg(F.avg("label")).scalar()
    return rows.where(F.col("is_test")).join(per_key, key, "left").select(
        "row_id", F.coalesce(F.col("p_key"), overall).alias("p_delay")
    )
