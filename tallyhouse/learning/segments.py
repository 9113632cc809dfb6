"""Customer segmentation by recency, frequency and revenue (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.schedules import REPORT_DATE
from tallyhouse.reports.sales import aggregate_sales_by_customer
from tallyhouse.session import materialize
from tallyhouse.sources.lake import Lake

RFM_COLUMNS = ("recency_days", "invoice_count", "net_revenue")


def with_segment(customers: DataFrame, segments: int, seed: int) -> DataFrame:
    """Add a k-means ``segment`` computed from the three RFM columns. Segment 0 has the highest spend.

    The features are long-tailed and have different units, so they are log-transformed and standardised.
    """
    customers = materialize(customers)
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in RFM_COLUMNS
    ]
    row_count, *stats = customers.agg(
        F.count("*"), *(F.struct(F.avg(x), F.stddev_pop(x)) for x in log_features)
    ).first()
    if not row_count:
        return customers.withColumn("segment", F.lit(0))

    scaled = [
        (x - mean) / stddev if stddev else F.lit(0.0)
        for x, (mean, stddev) in zip(log_features, stats)
    ]
    features_df = customers.withColumn("features", array_to_vector(F.array(*scaled)))
    model = KMeans(k=segments, seed=seed, maxIter=50, tol=0.005).fit(features_df)

    spend = [
        centroid[RFM_COLUMNS.index("net_revenue")]
        for centroid in model.clusterCenters()
    ]
    clusters_by_spend = sorted(range(len(spend)), key=lambda cluster: -spend[cluster])
    labels = F.lit([clusters_by_spend.index(cluster) for cluster in range(len(spend))])
    return model.transform(features_df).select(
        *customers.columns, labels[F.col("prediction")].alias("segment")
    )


def customer_segments(
    spark: SparkSession,
    lake_dir: str,
    as_of: date = REPORT_DATE,
    segments: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Return the recency, invoice count, revenue and segment of every customer with a purchase."""
    return with_segment(
        aggregate_sales_by_customer(Lake(spark, lake_dir), as_of), segments, seed
    )
