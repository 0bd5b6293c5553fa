"""Connected components by randomised contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis"
(ICDE 2020). Each iteration keeps only nodes with the minimum hash in some neighbourhood. This
removes a constant fraction of the nodes in expectation for any graph, so the number of iterations
is logarithmic and the tables keep shrinking. Fully contracted components drop out immediately.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.joins import lookup
from riskframe.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label every ``node`` in the undirected edge list (``a``, ``b``) with its ``component``.

    The label is an arbitrary node of the component. A self-loop only declares the node.
    Adjacency lists are never collected, so nodes may have any degree.
    """
    edges_df = materialize(edges_df.select("a", "b"), "links")
    merge_history = []
    for seed in count():
        merge_history.append(materialize(_get_merge_targets(edges_df, seed), "merges"))
        edges_df = materialize(_contract_edges(edges_df, merge_history[-1]), "links")
        if edges_df.isEmpty():
            break

    labels_df = merge_history.pop()
    for merges_df in reversed(merge_history):
        final_targets_df = labels_df.select(
            F.col("node").alias("target"), F.col("target").alias("final")
        )
        labels_df = lookup(merges_df, final_targets_df, "target").select(
            "node", F.coalesce("final", "target").alias("target")
        )
    return labels_df.withColumnRenamed("target", "component")


def _get_merge_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each node to its minimum-hash neighbour, taking a second such hop if it lowers the hash.

    A node takes the first hop even if its own hash is lower. All spokes of a hub therefore get
    the same target, so a firm and its insured staff are merged in a single iteration.
    """

    def hash_node(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    both_directions = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    min_hash_neighbour = F.min_by(
        "other", F.when(F.col("other") != F.col("node"), hash_node("other"))
    )
    hops_df = (
        edges_df.select(F.inline(both_directions).alias("node", "other"))
        .groupBy("node")
        .agg(F.coalesce(min_hash_neighbour, "node").alias("next"))
    )
    target = F.when(hash_node("onward") < hash_node("next"), F.col("onward")).otherwise(
        F.col("next")
    )
    return lookup(hops_df, hops_df.toDF("next", "onward"), "next").select(
        "node", target.alias("target")
    )


def _contract_edges(edges_df: DataFrame, merges_df: DataFrame) -> DataFrame:
    """Replace endpoints with their merge targets, dropping self-loops and duplicate edges."""
    is_not_self_loop = F.col("a") != F.col("b")
    edges_df = edges_df.where(is_not_self_loop)
    for endpoint in ("a", "b"):
        joined_df = lookup(
            edges_df, merges_df.withColumnRenamed("node", endpoint), endpoint, "inner"
        )
        edges_df = joined_df.drop(endpoint).withColumnRenamed("target", endpoint)
    return (
        edges_df.where(is_not_self_loop)
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
