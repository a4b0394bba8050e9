"""Per-row binary search of a sorted array, compatible with whole-stage code generation."""

from pyspark.sql import DataFrame


def add_search_rank(
    df: DataFrame, element_template: str, value_expr: str, max_length: int
) -> DataFrame:
    """Add ``_rank``, the number of elements ``<= value_expr`` in an ascending array (0 for nulls).

    ``element_template`` and ``value_expr`` are SQL strings. The template must read the array at
    index ``{}`` and return null past its end, like ``get(starts, {})``. The search is unrolled
    because a lambda would disable whole-stage code generation, and a joined array would then be
    copied for every row.
    """
    rank, search_steps = "0", {}
    for bit in reversed(range(max_length.bit_length())):
        candidate_rank, name = f"{rank} + {1 << bit}", f"_halving_{bit}"
        search_steps[name] = (
            f"if({element_template.format(f'{candidate_rank} - 1')} <= {value_expr}, {candidate_rank}, {rank})"
        )
        rank = name
    with_steps = df.selectExpr(
        "*", *(f"{step} AS {name}" for name, step in search_steps.items())
    )
    # The generator blocks filter pushdown, which would triple the predicate's size at each step.
    return with_steps.selectExpr("*", f"explode(array({rank})) AS _rank").drop(
        *search_steps
    )
