"""Customer clusters by age, income and spend."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.columns import total_spend
from patronage.session import write_scratch_table

MEASURES = ("age", "income", "spent")


def customer_clusters(clean: DataFrame, clusters: int = 4, starts: int = 3) -> DataFrame:
    """``(ID, cluster)`` for every row of the clean customer table, clusters
    numbered from 1 by ascending mean income.

    Age, income and total spend count alike: each is taken as standard
    deviations from its mean, or 0 where all rows agree. Of ``starts`` runs of
    k-means from different centres the tightest wins. Rows with equal measures
    are fitted as one point with their number as weight. With no more distinct
    points than ``clusters``, each is a cluster of its own.
    """
    rows = write_scratch_table(clean.select("ID", F.col("Age").cast("double").alias("age"), F.col("Income").alias("income"),
                                            total_spend().cast("double").alias("spent")), "cluster-rows")
    stats = rows.agg(*[f(m).alias(f"{f.__name__}_{m}") for m in MEASURES for f in (F.mean, F.stddev_samp)]).first()
    scaled = [F.lit(0.0).alias(f"x_{m}") if not stats[f"stddev_samp_{m}"]
              else ((F.col(m) - stats[f"mean_{m}"]) / stats[f"stddev_samp_{m}"]).alias(f"x_{m}") for m in MEASURES]
    points = (VectorAssembler(inputCols=[f"x_{m}" for m in MEASURES], outputCol="features")
              .transform(rows.groupBy(*MEASURES).agg(F.count(F.lit(1)).cast("double").alias("weight")).select("*", *scaled)))
    points = write_scratch_table(points.select(*MEASURES, "weight", "features"), "cluster-points")
    if len(points.take(clusters + 1)) <= clusters:
        own = points.select(*MEASURES, F.row_number().over(Window.orderBy("income", "age", "spent")).alias("cluster"))
        return rows.join(own, list(MEASURES)).select("ID", "cluster")
    fits = [KMeans(k=clusters, seed=seed, maxIter=100, tol=1e-4, weightCol="weight").fit(points) for seed in range(starts)]
    best = min(fits, key=lambda fit: fit.summary.trainingCost)
    placed = best.transform(points)
    means = placed.groupBy("prediction").agg((F.sum(F.col("income") * F.col("weight")) / F.sum("weight")).alias("mean")).collect()
    number = {r["prediction"]: n for n, r in enumerate(sorted(means, key=lambda r: r["mean"]), 1)}
    cluster = F.element_at(F.create_map(*[F.lit(x) for pair in number.items() for x in pair]), F.col("prediction"))
    return rows.join(placed.select(*MEASURES, cluster.alias("cluster")), list(MEASURES)).select("ID", "cluster")
