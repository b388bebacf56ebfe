"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, greatest, lit, log1p

from tillwork.functions.dates import TimestampLike
from tillwork.operators.customers.activity import summarize_buyers
from tillwork.plans.scratch import materialize
from tillwork.sources.shop import Shop

_RFM_COLUMNS = ("recency_days", "order_count", "total_amount")


def segment_customers(
    shop: Shop, as_of: TimestampLike, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each buyer's summary and k-means ``segment``, with segments numbered by ascending spend.

    Features are log-transformed and standardized first, so neither spend nor a single outlier dominates.
    """
    buyers = materialize(summarize_buyers(shop, as_of))
    if buyers.isEmpty():
        return buyers.withColumn("segment", lit(0))

    log_features = {
        f"log_{name}": log1p(greatest(col(name).cast("double"), lit(0.0)))
        for name in _RFM_COLUMNS
    }
    features_df = VectorAssembler(
        inputCols=list(log_features), outputCol="logs"
    ).transform(buyers.withColumns(log_features))
    features_df = (
        StandardScaler(inputCol="logs", outputCol="features", withMean=True)
        .fit(features_df)
        .transform(features_df)
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit(features_df)

    centroid_spends = [
        centroid[_RFM_COLUMNS.index("total_amount")]
        for centroid in model.clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spends)), key=centroid_spends.__getitem__
    )
    segment = array_position(lit(clusters_by_spend), col("prediction")) - 1
    return model.transform(features_df).select(
        *buyers.columns, segment.cast("int").alias("segment")
    )
