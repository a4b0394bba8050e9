"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join, and never increases the edge count. The number of steps
grows with the logarithm of a component's size rather than with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigline.functions.columns import stack_rows
from rigline.operators.keyed import attach
from rigline.sources.scratch import LoopState

_LINKS_PER_FILE = 250_000


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots are omitted."""
    state = LoopState()
    edges_df = state.replace(
        df.filter(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("high"),
            F.least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )
    n_files = 1 + edges_df.count() // _LINKS_PER_FILE
    while not _is_star_forest(edges_df):
        edges_df = state.replace(_small_star(_large_star(edges_df)).coalesce(n_files))
    return edges_df.toDF("node", "root")


def _find_min_neighbours(edges_df: DataFrame, node_col: str) -> DataFrame:
    return edges_df.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("least")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = attach(edges_df, _find_min_neighbours(edges_df, "low"), ["low"], "left")
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    joined_df = attach(edges_df, _find_min_neighbours(edges_df, "high"), ["high"])
    return joined_df.select(node.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = stack_rows(
        {"node": F.col("high"), "is_high": F.lit(True)},
        {"node": F.col("low"), "is_high": F.lit(False)},
    )
    is_unconverged = F.bool_or("is_high") & (F.count("*") > 1)
    nodes_df = (
        edges_df.select(endpoints)
        .groupBy("node")
        .agg(is_unconverged.alias("is_unsettled"))
    )
    return nodes_df.filter("is_unsettled").isEmpty()
