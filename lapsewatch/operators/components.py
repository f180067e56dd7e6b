"""Connected components of a graph with 64-bit integer node ids.

Applies randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020) until no edges remain. Each iteration merges a constant fraction of the
nodes into a neighbour, so even a long chain converges in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.skew import HotKeys, salted_join, stage_with_hot_keys
from lapsewatch.sources.scratch import stage, stage_and_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the components of the undirected edges ``(a, b)``, one ``node, label`` row per node.

    The label is the id of an arbitrary node in the component. Self-loops are ignored.
    """
    edges, edge_count = stage_and_count(_normalize_edges(edges))
    labels = edges.selectExpr("a AS node", "b AS label")
    contractions = []
    while edge_count:
        targets = _merge_targets(edges, seed=len(contractions))
        mapping, hot_nodes = stage_with_hot_keys(
            targets, "node", "degree", 2 * edge_count
        )
        relabelled_df = _relabel(
            edges, "a", mapping, hot_nodes, spread_by="b"
        ).distinct()
        edges, edge_count = stage_and_count(
            _normalize_edges(
                _relabel(relabelled_df, "b", mapping, hot_nodes, spread_by="a")
            )
        )
        contractions.append((mapping.drop("degree"), hot_nodes))

    if contractions:
        labels, _ = contractions.pop()
    for mapping, hot_nodes in reversed(contractions):
        labels = stage(_relabel(mapping, "label", labels, hot_nodes, spread_by="node"))
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's ``degree`` and the lowest-hash node among itself and its neighbours."""
    salt = F.lit(seed)
    min_endpoint = F.when(F.xxhash64(salt, "a") < F.xxhash64(salt, "b"), F.col("a"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        min_endpoint.otherwise(F.col("b")).alias("label"),
    )
    min_hash_label = F.min_by("label", F.xxhash64(salt, "label"))
    return candidates.groupBy("node").agg(
        min_hash_label.alias("label"), F.count("*").alias("degree")
    )


def _relabel(
    df: DataFrame, node_col: str, labels: DataFrame, hot_nodes: HotKeys, spread_by: str
) -> DataFrame:
    lookup = labels.select(
        F.col("node").alias(node_col), F.col("label").alias("new_label")
    )
    joined_df = salted_join(
        df, lookup, node_col, "left", spread_by=spread_by, hot=hot_nodes
    )
    return joined_df.withColumn(node_col, F.coalesce("new_label", node_col)).select(
        *df.columns
    )
