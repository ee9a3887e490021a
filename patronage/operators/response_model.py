"""Scores for the last campaign: how likely a customer is to accept it."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import total_spend
from patronage.schema import AMOUNTS, RAW_COLUMNS, TEXT_COLUMNS

NUMBERS = [name for name, _ in RAW_COLUMNS if name not in {"ID", "Response", *TEXT_COLUMNS}]
# The score of a customer for whom there is nobody else to learn from.
UNKNOWN = 0.5


def _predictors() -> dict[str, Column]:
    """Every number of the record; amounts and income, which have long tails,
    also as logarithms."""
    tails = {f"log_{c}": F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))) for c in ["Income", *AMOUNTS]}
    return {**{c: F.col(c).cast("double") for c in NUMBERS}, **tails,
            "log_total": F.log1p(F.greatest(total_spend().cast("double"), F.lit(0.0)))}


def response_scores(customers: DataFrame, folds: int = 3) -> DataFrame:
    """``(ID, Response, score)`` for every row of ``customers``, which must
    have no missing numbers.

    Customers are dealt into ``folds`` by a hash of their ID, and each fold is
    scored by a logistic regression fitted to all the others, so no score
    reflects the customer's own answer. A fold without others scores 0.5.
    """
    predictors = _predictors()
    rows = customers.select("ID", "Response", F.pmod(F.xxhash64("ID"), F.lit(folds)).alias("fold"),
                            *[c.alias(f"x_{name}") for name, c in predictors.items()])
    present = {r["fold"] for r in rows.select("fold").distinct().collect()}
    model = Pipeline(stages=[
        VectorAssembler(inputCols=[f"x_{name}" for name in predictors], outputCol="features"),
        LogisticRegression(labelCol="Response", regParam=0.001, maxIter=50)])
    scored = []
    for fold in sorted(present):
        own = rows.where(F.col("fold") == fold)
        if len(present) > 1:
            fitted = model.fit(rows.where(F.col("fold") != fold))
            score = F.get(vector_to_array("probability"), 1)
            scored.append(fitted.transform(own).select("ID", "Response", F.coalesce(score, F.lit(0.0)).alias("score")))
        else:
            scored.append(own.select("ID", "Response", F.lit(UNKNOWN).alias("score")))
    return reduce(DataFrame.union, scored) if scored else rows.select("ID", "Response", F.lit(UNKNOWN).alias("score"))
