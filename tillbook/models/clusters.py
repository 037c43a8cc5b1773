"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log1p, struct

from tillbook.session import run_in_parallel, materialize

_RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def cluster_customers(
    rfm: DataFrame, num_clusters: int = 5, num_runs: int = 3
) -> DataFrame:
    """Add a ``cluster`` column using k-means on log-transformed, standardized RFM metrics.

    The log transform keeps a few very large accounts from forming their own clusters. K-means can
    converge to a poor local optimum, so the best of ``num_runs`` seeded runs is used.
    """
    log_features = {
        f"log_{name}": log1p(greatest(name, lit(0))) for name in _RFM_COLUMNS
    }
    points = materialize(rfm.withColumns(log_features))
    feature_struct = struct(*log_features)
    if not points.agg(F.min(feature_struct) != F.max(feature_struct)).first()[0]:
        # MLlib's k-means fails on fewer than two distinct points.
        return points.select(*rfm.columns, lit(0).alias("cluster"))

    points = VectorAssembler(inputCols=list(log_features), outputCol="logs").transform(
        points
    )
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    points = scaler.fit(points).transform(points)
    models = run_in_parallel(
        rfm.sparkSession,
        lambda seed: KMeans(k=num_clusters, seed=seed, maxIter=50, tol=0.005).fit(
            points
        ),
        range(num_runs),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).select(
        *rfm.columns, col("prediction").alias("cluster")
    )
