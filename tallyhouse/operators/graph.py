"""Root resolution and connected components for graphs of any depth, using a logarithmic number of joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.session import materialize


def resolve_roots(parent_links: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node``; both are null if its parent chain ends in a cycle.

    ``parent_links`` has one row per ``node``, with a ``parent`` that is another node, or null for a root.

    Uses pointer jumping: each iteration points unresolved nodes at their ancestor's ancestor, doubling the distance
    covered. While any unresolved node has a root, every iteration resolves at least one node. If an iteration makes
    no progress, only cycles and their descendants remain.
    """
    pointers = materialize(
        parent_links.select(
            "node",
            F.coalesce("parent", "node").alias("root"),
            F.isnotnull("parent").cast("int").alias("depth"),
            F.isnull("parent").alias("settled"),
        )
    )
    resolved_dfs, previous_count = [], None
    while True:
        resolved_dfs.append(pointers.filter("settled"))
        unresolved = pointers.filter("NOT settled")
        unresolved_count = unresolved.count()
        if unresolved_count in (0, previous_count):
            return union_all([*resolved_dfs, unresolved.select("node")]).drop("settled")
        previous_count = unresolved_count
        ancestors = union_all([*resolved_dfs, unresolved]).toDF(
            "root", "next_root", "next_depth", "next_settled"
        )
        joined = lookup(unresolved, ancestors, "root", "inner")
        next_pointers = joined.selectExpr(
            "node", "next_root", "depth + next_depth", "next_settled"
        )
        pointers = materialize(next_pointers.toDF(*pointers.columns))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another with ``component``, the minimum node in its component.

    ``edges`` has two columns, the endpoints of an undirected edge. Each iteration links nodes to their minimum
    neighbour and contracts the resulting trees to their roots, then repeats on the remaining edges between trees.
    """
    edges = materialize(_canonicalize_edges(edges))
    labels = None
    while labels is None or not edges.isEmpty():
        endpoints = edges.select(F.col("high").alias("node"), "low").unionByName(
            edges.select(F.col("low").alias("node")), allowMissingColumns=True
        )
        roots = resolve_roots(
            endpoints.groupBy("node").agg(F.min("low").alias("parent"))
        ).drop("depth")
        labels = (
            roots.toDF("node", "component")
            if labels is None
            else materialize(_replace_with_roots(labels, "component", roots))
        )
        edges = materialize(
            _canonicalize_edges(
                _replace_with_roots(
                    _replace_with_roots(edges, "low", roots), "high", roots
                )
            )
        )
    return labels


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Order each edge's endpoints as ``low`` and ``high``, drop self-loops and deduplicate."""
    endpoints = edges.select(
        F.least(*edges.columns).alias("low"), F.greatest(*edges.columns).alias("high")
    )
    return endpoints.filter(F.col("low") < F.col("high")).distinct()


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, if it has one."""
    return (
        lookup(df, roots, {column: "node"})
        .withColumn(column, F.coalesce("root", column))
        .drop("root")
    )
