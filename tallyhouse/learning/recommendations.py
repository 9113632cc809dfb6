"""Product recommendations for each customer, based on the purchases of similar customers.

Customers and products are co-clustered by label propagation for bipartite modularity (Barber, 2007): the two sides
are updated alternately, and each node joins the cluster where its edge weight most exceeds the expected weight. All
purchases are used, and the number of clusters is determined by the data. Each customer is then recommended the most
popular products in its cluster. Every step is linear in the number of purchases: there are no all-pairs comparisons
of customers or products.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model.lake_tables import INVOICE_LINES
from tallyhouse.operators.joins import salted_lookup, adaptive_lookup
from tallyhouse.operators.ranking import with_running_totals, top_n_per_group
from tallyhouse.operators.sizing import deal
from tallyhouse.reports.customers import get_purchases
from tallyhouse.session import materialize, materialize_steps
from tallyhouse.sources.lake import Lake

ITERATIONS = 3

_CUSTOMER, _PRODUCT = _PAIR = ["customer_key", "product_key"]
_PAGE_SIZE = 32


def recommend(
    orders: DataFrame, list_length: int, iterations: int = ITERATIONS
) -> DataFrame:
    """Return up to ``list_length`` products per customer that others have bought and the customer has not.

    ``orders`` holds the number of ``days`` on which each ``customer_key`` ordered each ``product_key``. A product's
    score is its buyer count in the customer's cluster, plus a fraction that grows with its overall buyer count. The
    fraction breaks ties and ranks products that nobody in the cluster bought.
    """
    orders = materialize(orders)
    buyer_counts = orders.groupBy(_PRODUCT).agg(F.count("*").alias("buyers"))
    global_scores = buyer_counts.select(
        _PRODUCT, F.expr("buyers / (buyers + 1) AS score"), F.lit("all").alias("group")
    )
    with_buyers = adaptive_lookup(orders, buyer_counts, _PRODUCT, spread_by=_CUSTOMER)
    clusters = materialize_steps(
        orders.sparkSession, lambda: _cluster_customers(with_buyers, iterations)
    )
    clustered_orders = adaptive_lookup(orders, clusters, _CUSTOMER, spread_by=_PRODUCT)
    order_count = orders.count()
    cluster_counts = materialize(
        deal(clustered_orders, ["group", _PRODUCT], order_count)
        .groupBy("group", _PRODUCT)
        .count()
    )
    scored = adaptive_lookup(
        cluster_counts, global_scores.drop("group"), _PRODUCT, spread_by="group"
    )
    cluster_scores = scored.withColumn("score", F.expr("count + score"))

    candidates = _get_top_ranked_pages(cluster_scores, clusters, list_length).union(
        _get_top_ranked_pages(
            global_scores, clusters.withColumn("group", F.lit("all")), list_length
        )
    )
    # Per customer, each of the two rankings yields one candidate per order, plus list_length, rounded up to a page.
    candidates = deal(
        candidates,
        _PAIR,
        2 * (order_count + clusters.count() * (list_length + _PAGE_SIZE)),
    )
    unpurchased = (
        candidates.groupBy(*_PAIR)
        .agg(F.max("score").alias("score"))
        .join(orders, _PAIR, "left_anti")
    )
    top_products = top_n_per_group(
        unpurchased,
        [_CUSTOMER],
        [F.desc("score"), _PRODUCT],
        list_length,
        "list_position",
    )
    return top_products.select(_CUSTOMER, "list_position", _PRODUCT, "score")


def product_recommendations(
    spark: SparkSession,
    lake_dir: str,
    cut_off: date = date(2024, 4, 1),
    list_length: int = 10,
) -> DataFrame:
    """Recommend new products to every customer, using only purchases dated before ``cut_off``."""
    lake = Lake(spark, lake_dir)
    history = deal(
        get_purchases(lake).filter(F.col("invoice_date") < cut_off),
        _PAIR,
        lake.raw(INVOICE_LINES).count(),
    )
    return recommend(
        history.groupBy(*_PAIR).agg(F.count_distinct("invoice_date").alias("days")),
        list_length,
    )


def _cluster_customers(orders: DataFrame, iterations: int) -> DataFrame:
    """Return each customer's cluster (``group``) and number of ``products``. Each product starts in its own cluster."""
    idf = F.ln((orders.select(_CUSTOMER).distinct().count() + 1) / F.col("buyers"))
    # Integer weights make sums independent of order, so near ties resolve deterministically.
    edges = materialize(
        orders.select(*_PAIR, F.ceil(1000 * idf * F.col("days")).alias("weight"))
    )
    total_weight, edge_count = edges.agg(F.sum("weight"), F.count("*")).first()

    def propagate_labels(node_key: str, neighbour_labels: DataFrame) -> DataFrame:
        joined = adaptive_lookup(
            edges, neighbour_labels, neighbour_labels.columns[0], spread_by=node_key
        )
        keys = [node_key, "group"]
        weights = materialize(
            deal(joined, keys, edge_count)
            .groupBy(*keys)
            .agg(F.sum("weight").alias("weight"))
        )
        node_totals, cluster_totals = (
            weights.groupBy(key).agg(F.sum("weight").alias(f"{key}_weight"))
            for key in (node_key, "group")
        )
        modularity_gain = F.col("weight") - F.col(
            f"{node_key}_weight"
        ) / total_weight * F.col("group_weight")
        with_cluster_totals = adaptive_lookup(
            weights, cluster_totals, "group", spread_by=node_key
        )
        with_totals = adaptive_lookup(
            with_cluster_totals,
            node_totals,
            node_key,
            spread_by="group",
            source=weights,
        )
        return with_totals.groupBy(node_key).agg(
            F.max(F.struct(modularity_gain, "group"))["group"].alias("group")
        )

    customer_labels = propagate_labels(
        _CUSTOMER, edges.select(_PRODUCT, F.col(_PRODUCT).alias("group")).distinct()
    )
    for _ in range(iterations - 1):
        customer_labels = propagate_labels(
            _CUSTOMER, propagate_labels(_PRODUCT, customer_labels)
        )
    return customer_labels.join(
        edges.groupBy(_CUSTOMER).agg(F.count("*").alias("products")), _CUSTOMER
    )


def _get_top_ranked_pages(
    scores: DataFrame, customers: DataFrame, list_length: int
) -> DataFrame:
    """Return enough pages of each customer's cluster ranking to cover its top ``list_length`` unpurchased products."""
    ranked = with_running_totals(
        scores, ["group"], [F.desc("score"), _PRODUCT], {"rows": F.lit(1)}
    )
    page_key = F.struct("group", "page").alias("page")
    pages = ranked.withColumn("page", F.expr(f"rows_before div {_PAGE_SIZE}")).select(
        page_key, _PRODUCT, "score"
    )
    page_numbers = F.sequence(
        F.lit(0), F.expr(f"(products + {list_length} - 1) div {_PAGE_SIZE}")
    )
    customer_pages = customers.withColumn("page", F.explode(page_numbers)).select(
        _CUSTOMER, page_key
    )
    return salted_lookup(
        customer_pages, pages, "page", "inner", spread_by=_CUSTOMER
    ).select(*_PAIR, "score")
