"""Find related customer accounts by billing hierarchy, shared contact details and name similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import normalize_name, normal_text, normalize_phone
from tallyhouse.model.lake_tables import CUSTOMERS
from tallyhouse.operators.graph import connected_components, resolve_roots
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.similarity import find_similar_pairs
from tallyhouse.session import materialize
from tallyhouse.sources.lake import Lake


def bill_to_hierarchy(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Resolve each customer's root bill-to account, at any depth. Chains that end in a cycle have no root.

    An account is a root if its bill-to id is its own id, null or unknown.
    """
    customers = materialize(
        Lake(spark, lake_dir).latest(CUSTOMERS, "customer_name", "bill_to_customer_id")
    )
    bill_to_id = F.col("bill_to_customer_id")
    accounts = customers.select("customer_id")
    joined = lookup(
        customers, accounts, {"bill_to_customer_id": "customer_id"}, found="is_known"
    )
    parent = F.when(
        F.col("is_known") & (bill_to_id != F.col("customer_id")), bill_to_id
    )
    roots = resolve_roots(
        joined.select(F.col("customer_id").alias("node"), parent.alias("parent"))
    )

    members = customers.join(
        roots.toDF("customer_id", "root_key", "depth"), "customer_id"
    )
    return _with_parent_account(members, "root_key", "root_name", "family_size").select(
        F.col("customer_id").alias("customer_key"),
        "root_key",
        "root_name",
        "depth",
        "family_size",
        F.isnull("root_key").alias("in_loop"),
    )


def duplicate_customer_groups(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Group accounts that share a phone number or website, directly or transitively, under their lowest id.

    Each account is linked only to the lowest id with the same contact, which gives the same connected components as
    linking every pair.
    """
    customers = materialize(
        Lake(spark, lake_dir)
        .latest(CUSTOMERS)
        .select(
            "customer_id",
            "customer_name",
            normalize_phone("phone_number").alias("phone"),
            normal_text("website_url").alias("site"),
        )
    )
    contacts = customers.unpivot(
        "customer_id", ["phone", "site"], "kind", "contact"
    ).dropna(subset="contact")
    contact_groups = contacts.groupBy("kind", "contact").agg(
        F.min("customer_id").alias("first_id"), F.count("*").alias("n")
    )
    edges = lookup(
        contacts, contact_groups.filter("n > 1"), ["kind", "contact"], "inner"
    ).select("customer_id", "first_id")

    with_component = customers.join(
        connected_components(edges).toDF("customer_id", "component"),
        "customer_id",
        "left",
    )
    members = with_component.withColumn(
        "master_key", F.coalesce("component", "customer_id")
    )
    return _with_parent_account(
        members, "master_key", "master_name", "group_size"
    ).select(
        F.col("customer_id").alias("customer_key"),
        "master_key",
        "master_name",
        "group_size",
    )


def similar_customer_names(
    spark: SparkSession, lake_dir: str, max_edits: int = 2
) -> DataFrame:
    """Find customer pairs in the same city with names within ``max_edits`` edits, after normalizing case and spacing."""
    names = (
        Lake(spark, lake_dir)
        .latest(CUSTOMERS)
        .select(
            F.col("customer_id").alias("id"),
            F.col("delivery_city_id").alias("block"),
            normalize_name("customer_name").alias("text"),
        )
    )
    pairs = find_similar_pairs(names.dropna(), max_edits)
    return pairs.toDF("customer_a", "customer_b", "delivery_city_id", "edit_distance")


def _with_parent_account(
    members: DataFrame, parent_col: str, name_col: str, size_col: str
) -> DataFrame:
    """Add the name of the account referenced by ``parent_col`` as ``name_col`` and its group size as ``size_col``."""
    parent_name = F.when(
        F.col("customer_id") == F.col(parent_col), F.col("customer_name")
    )
    groups = members.groupBy(parent_col).agg(
        F.max(parent_name).alias(name_col), F.count("*").alias(size_col)
    )
    return lookup(members, groups, parent_col)
