"""Least-squares estimation of node offsets from differences measured along a graph's edges.

The matrix of the normal equations is the weighted graph Laplacian. Spark solves all components at
once with the conjugate gradient method, using one join of edges and nodes per iteration. A block
Jacobi preconditioner splits the sorted nodes into fixed-size blocks and solves each exactly, so
only edges between blocks require extra iterations.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigline.functions.columns import integer_divide, stack_rows
from rigline.operators.keyed import attach
from rigline.operators.ordered import range_partition_series, gapless_index
from rigline.sources.scratch import LoopState, stage

BLOCK_NODES = 512

# Without this diagonal term, a block that contains all edges of its nodes is singular.
_DIAGONAL_REGULARISATION = 1e-12


def solve_least_squares_offsets(
    edges: DataFrame,
    tolerance: float,
    max_steps: int = 1000,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return the ``offset`` of each ``node`` in ``edges``; offsets sum to 0 in each component.

    ``edges`` has ``component``, the nodes ``a`` and ``b``, a positive ``weight`` and the measured
    ``difference``. Every offset is guaranteed to be within ``tolerance`` of the solution that
    minimises the sum of ``weight * (offset(a) - offset(b) - difference) ** 2``. Raises
    ``ArithmeticError`` if the solver does not converge within ``max_steps`` iterations.
    """
    state = LoopState()
    nodes, directed_edges = _build_linear_system(edges, block_nodes)
    nodes = state.replace(nodes)
    for iteration in range(max_steps + 1):
        # Effective resistance bound: residuals act as currents, and the resistance between any two
        # nodes is at most that of a path of minimum-weight edges through the whole component.
        error_bound = F.expr("sum(abs(residual)) / 2 * count(*) / min(weakest)")
        is_unconverged = (error_bound > tolerance).alias("is_open")
        components = nodes.groupBy("component").agg(
            is_unconverged, F.avg("offset").alias("mean")
        )
        nodes_with_status = attach(nodes, components, ["component"])
        if components.where("is_open").isEmpty():
            return nodes_with_status.selectExpr("node", "offset - mean AS offset")
        if iteration < max_steps:
            nodes = state.replace(
                _conjugate_gradient_step(
                    nodes_with_status, directed_edges, state
                ).select(*nodes.columns)
            )
    raise ArithmeticError(
        f"The offsets are not within {tolerance} after {max_steps} steps."
    )


def _build_linear_system(
    edges: DataFrame, block_nodes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the indexed nodes with their initial solver state, and the directed edges by index."""
    a = F.col("a")
    b = F.col("b")
    difference = F.col("difference")
    both_directions = stack_rows(
        {"node": a, "other": b, "difference": difference},
        {"node": b, "other": a, "difference": -difference},
    )
    directed_edges = (
        edges.select("component", F.col("weight").cast("double"), both_directions)
        .groupBy("component", "node", "other")
        .agg(
            F.expr("sum(weight) AS weight"), F.expr("sum(weight * difference) AS asked")
        )
    )
    node_stats = directed_edges.groupBy("component", "node").agg(
        *map(
            F.expr,
            [
                "sum(weight) AS degree",
                "min(weight) AS weakest",
                "sum(asked) AS residual",
            ],
        )
    )
    nodes = stage(
        gapless_index(
            *range_partition_series(node_stats, [], ["component", "node"]), "number"
        )
    )
    for endpoint_col, index_col in [("node", "number"), ("other", "neighbour")]:
        directed_edges = attach(
            directed_edges,
            nodes.select("node", "number").toDF(endpoint_col, index_col),
            [endpoint_col],
        )
    directed_edges = stage(directed_edges.select("number", "neighbour", "weight"))

    block_id = integer_divide(F.col("number"), block_nodes)
    block_adjacency = (
        directed_edges.where(
            block_id == integer_divide(F.col("neighbour"), block_nodes)
        )
        .groupBy("number")
        .agg(F.collect_list(F.struct("neighbour", "weight")).alias("arcs"))
        .selectExpr("number", "arcs.neighbour AS neighbours", "arcs.weight AS weights")
    )
    initial_values = dict.fromkeys(
        ["offset", "direction", "energy", "guess"], F.lit(0.0)
    )
    return (
        nodes.join(block_adjacency, "number", "left").withColumns(
            {"block": block_id, **initial_values}
        ),
        directed_edges,
    )


def _conjugate_gradient_step(
    nodes: DataFrame, directed_edges: DataFrame, state: LoopState
) -> DataFrame:
    """Run one conjugate gradient iteration on all components; converged ones get step size 0."""
    preconditioned = state.replace(
        nodes.groupBy("block").applyInPandas(_solve_block, nodes.schema)
    )
    inner_products = preconditioned.groupBy("component").agg(
        F.expr("sum(residual * guess) AS new_energy")
    )
    direction = F.expr("guess + nvl(try_divide(new_energy, energy), 0) * direction")
    with_direction = attach(preconditioned, inner_products, ["component"]).withColumn(
        "direction", direction
    )
    neighbour_sums = (
        attach(
            directed_edges,
            with_direction.selectExpr("number AS neighbour", "direction"),
            ["neighbour"],
        )
        .groupBy("number")
        .agg(F.expr("sum(weight * direction) AS pull"))
    )
    laplacian_product = F.expr("degree * direction - pull")
    with_product = state.replace(
        with_direction.join(neighbour_sums, "number").withColumn(
            "image", laplacian_product
        )
    )
    step_size = F.expr(
        "if(bool_or(is_open), max(new_energy) / sum(direction * image), 0) AS length"
    )
    updates = {
        "offset": F.expr("offset + length * direction"),
        "residual": F.expr("residual - length * image"),
        "energy": F.col("new_energy"),
    }
    step_sizes = with_product.groupBy("component").agg(step_size)
    updated = attach(with_product, step_sizes, ["component"]).withColumns(updates)
    # Residuals sum to 0 in exact arithmetic. Remove floating-point drift, which iterating cannot fix.
    drift = updated.groupBy("component").agg(
        F.expr("sum(residual) / sum(degree) AS excess")
    )
    corrected_residual = F.expr("residual - degree * excess")
    return attach(updated, drift, ["component"]).withColumn(
        "residual", corrected_residual
    )


def _solve_block(block: pd.DataFrame) -> pd.DataFrame:
    """Precondition one block's residuals by solving its system with all other nodes held fixed."""
    block = block.sort_values("number")
    matrix = np.diag(block["degree"] * (1 + _DIAGONAL_REGULARISATION))
    first_index = block["number"].iloc[0]
    for row, neighbours, weights in zip(matrix, block["neighbours"], block["weights"]):
        if neighbours is not None:
            row[neighbours - first_index] = -weights
    return block.assign(guess=np.linalg.solve(matrix, block["residual"]))
