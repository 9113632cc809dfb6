"""Market basket analysis. A basket is the set of items ordered under one invoice id."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model.lake_tables import INVOICE_LINES
from tallyhouse.operators.cooccurrence import (
    find_frequent_pairs,
    neighbour_counts,
    page_rank,
    filter_multi_item_baskets,
)
from tallyhouse.reports.sales import is_purchase
from tallyhouse.session import materialize, materialize_steps, run_concurrently
from tallyhouse.sources.lake import Lake


def get_basket_items(lake: Lake) -> DataFrame:
    """Return the distinct ``(basket, item)`` rows, whether or not the invoice header has been ingested."""
    lines = lake.raw(INVOICE_LINES).filter(is_purchase() & F.isnotnull("invoice_id"))
    return materialize(
        lines.selectExpr("invoice_id AS basket", "stock_item_id AS item").distinct()
    )


def basket_rules(spark: SparkSession, lake_dir: str, min_baskets: int = 3) -> DataFrame:
    """Compute support, confidence and lift for product pairs that co-occur in at least ``min_baskets`` baskets."""
    basket_items = get_basket_items(Lake(spark, lake_dir))
    total_baskets = basket_items.agg(F.count_distinct("basket")).scalar()
    pair_baskets = F.col("pair_baskets")
    return find_frequent_pairs(basket_items, min_baskets).select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        pair_baskets,
        "baskets_a",
        "baskets_b",
        (pair_baskets / total_baskets).alias("support"),
        (pair_baskets / F.col("baskets_a")).alias("confidence_a_to_b"),
        (pair_baskets / F.col("baskets_b")).alias("confidence_b_to_a"),
        (pair_baskets / F.col("baskets_a") * total_baskets / F.col("baskets_b")).alias(
            "lift"
        ),
    )


def product_copurchase_rank(
    spark: SparkSession, lake_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph, using PageRank weighted by shared invoices."""

    def compute_centrality() -> DataFrame:
        multi_item_baskets = materialize(
            filter_multi_item_baskets(get_basket_items(Lake(spark, lake_dir)))
        )
        jobs = [
            partial(neighbour_counts, multi_item_baskets),
            partial(page_rank, multi_item_baskets, iterations, damping),
        ]
        neighbours, scores = run_concurrently(spark, jobs)
        return neighbours.join(scores, "item").withColumnRenamed("item", "product_key")

    return materialize_steps(spark, compute_centrality)
