"""Predict which customers will churn, defined as placing no order in the next period.

The model is trained on features as of one period before the cut-off, with churn labels from that final period.
Data dated on or after the cut-off never leaks into the features or the training labels.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import total
from tallyhouse.reports.sales import get_dated_invoices
from tallyhouse.session import materialize
from tallyhouse.sources.lake import Lake

RECENT_DAYS = (30, 90, 180)


def build_churn_features(
    daily_orders: DataFrame, cut_off: date, horizon_days: int
) -> DataFrame:
    """Build ``features`` as of the cut-off and a ``churned`` label for each customer with earlier invoices.

    ``daily_orders`` holds the invoice ``count`` per ``customer_id`` and ``invoice_date``.
    """
    age_days = F.datediff(F.lit(cut_off), "invoice_date")
    invoice_count = F.col("count")
    is_before_cut_off = age_days > 0
    customers = daily_orders.groupBy(F.col("customer_id").alias("customer_key")).agg(
        total(F.when(is_before_cut_off, invoice_count)).alias("history_invoices"),
        F.min(F.when(is_before_cut_off, age_days)).alias("recency_days"),
        F.max(age_days).alias("tenure_days"),
        *(
            total(F.when(age_days.between(1, days), invoice_count)).alias(
                f"last_{days}_days"
            )
            for days in RECENT_DAYS
        ),
        (F.count_if(~is_before_cut_off & (age_days > -horizon_days)) == 0).alias(
            "churned"
        ),
    )
    estimated_missed_orders = F.try_divide(
        F.col("history_invoices") * F.col("recency_days"), "tenure_days"
    )
    feature_cols = [
        "history_invoices",
        "recency_days",
        "tenure_days",
        *(f"last_{days}_days" for days in RECENT_DAYS),
    ]
    features = F.array(
        *(F.log1p(feature) for feature in (*feature_cols, estimated_missed_orders))
    )
    return customers.filter("history_invoices > 0").withColumn(
        "features", array_to_vector(features)
    )


def customer_churn(
    spark: SparkSession,
    lake_dir: str,
    cut_off: date = date(2024, 4, 1),
    horizon_days: int = 91,
) -> DataFrame:
    """Predict each customer's churn probability over the horizon from ``cut_off``, alongside the actual outcome."""
    invoices = get_dated_invoices(Lake(spark, lake_dir), F.isnotnull("customer_id"))
    daily_orders = materialize(invoices.groupBy("customer_id", "invoice_date").count())
    history = daily_orders.filter(F.col("invoice_date") < cut_off)
    training_data = build_churn_features(
        history, cut_off - timedelta(days=horizon_days), horizon_days
    )
    training_data = materialize(
        training_data.select("features", F.col("churned").cast("double").alias("label"))
    )
    customers = build_churn_features(daily_orders, cut_off, horizon_days)

    total_count, churned_count = training_data.agg(F.count("*"), total("label")).first()
    if 0 < churned_count < total_count:
        scored = (
            LogisticRegression(regParam=0.001, maxIter=40, tol=1e-5)
            .fit(training_data)
            .transform(customers)
        )
        probability = vector_to_array(F.col("probability"))[1]
    else:
        # A classifier needs both classes in the training data, so fall back to the Laplace-smoothed churn rate.
        scored = customers
        probability = F.lit((churned_count + 1) / (total_count + 2))
    return scored.select(
        "customer_key",
        "history_invoices",
        "recency_days",
        "churned",
        probability.alias("churn_probability"),
    )
