"""Per-group least-squares regression using only aggregations and joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigline.functions.columns import alias_columns
from rigline.operators.keyed import attach
from rigline.sources.scratch import stage

# A term is collinear if orthogonalisation leaves at most this fraction of its squared norm.
_COLLINEARITY_TOLERANCE = 1e-22


def add_fitted_values(
    df: DataFrame,
    key: Sequence[str],
    terms: Sequence[Column],
    target_col: str,
    weight_col: str,
) -> DataFrame:
    """Add ``fitted``, the per-key weighted fit of ``target_col`` on an intercept and ``terms``.

    Each term in turn is projected out of the rest (modified Gram-Schmidt). Unlike the normal
    equations, this is numerically stable for correlated terms such as speed and its square.
    Linearly dependent terms are skipped per group.
    """
    vectors = {
        f"_term_{index}": term for index, term in enumerate([F.lit(1.0), *terms])
    }
    vector_cols = [*vectors, "_residual"]
    current_df = df.withColumns({**vectors, "_residual": F.col(target_col)})

    def weighted_dot(left: Column, right: Column) -> Column:
        return F.sum(F.col(weight_col) * left * right)

    for index, (name, term) in enumerate(vectors.items()):
        current_df = stage(current_df)
        basis_vector, remaining_cols = F.col(name), vector_cols[index + 1 :]
        squared_norm = weighted_dot(basis_vector, basis_vector)
        denominator = F.when(
            squared_norm > _COLLINEARITY_TOLERANCE * weighted_dot(term, term),
            squared_norm,
        )
        coefficients = {
            f"{other}_share": F.coalesce(
                weighted_dot(basis_vector, F.col(other)) / denominator, F.lit(0.0)
            )
            for other in remaining_cols
        }
        residuals = {
            other: F.col(other) - F.col(f"{other}_share") * basis_vector
            for other in remaining_cols
        }
        coefficients_df = current_df.groupBy(*key).agg(*alias_columns(coefficients))
        current_df = (
            attach(current_df, coefficients_df, key)
            .withColumns(residuals)
            .drop(name, *coefficients)
        )
    return current_df.withColumn("fitted", F.col(target_col) - F.col("_residual")).drop(
        "_residual"
    )
