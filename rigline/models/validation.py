"""Leave-one-group-out cross-validation of ridge regression, using moments instead of repeated fits.

Groups are hashed into a fixed number of buckets. A group's training moments are pooled from the
other buckets and the other groups in its bucket. Nothing is subtracted from a total, so held-out
rows cannot leak into the models that predict them, even through floating-point error.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigline.models.common import covariance_matrix
from rigline.models.linear import Moments

NUM_BUCKETS = 1024

_ERROR_SCHEMA = "kind STRING, group STRING, rows BIGINT, exponent BIGINT, rmse DOUBLE, baseline DOUBLE"


def leave_one_group_out(
    df: DataFrame,
    group_col: str,
    input_cols: Sequence[str],
    target_col: str,
    exponents: Sequence[int],
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Compute each ``group``'s ``rmse`` when training on all other groups, per ``exponent``.

    The ridge penalty is ``10 ** exponent``, and ``baseline`` is the RMSE of predicting the training
    mean. A group that is the only one in its ``kind`` produces no rows.
    """
    columns = [*input_cols, target_col]
    moment_aggs = [
        F.count("*").alias("rows"),
        F.array(*map(F.avg, columns)).alias("mean"),
        covariance_matrix(columns).alias("covariance"),
    ]
    bucketed_df = df.withColumns(
        {"group": F.col(group_col), "bucket": F.pmod(F.xxhash64(group_col), buckets)}
    )
    buckets_pdf = (
        bucketed_df.groupBy("kind", "bucket")
        .agg(*moment_aggs)
        .toPandas()
        .sort_values("bucket")
    )
    out_of_bucket = {
        (kind, bucket): pooled
        for kind, kind_pdf in buckets_pdf.groupby("kind")
        for bucket, pooled in zip(
            kind_pdf["bucket"], _pool_leave_one_out(_to_moments(kind_pdf), [])
        )
    }

    def evaluate_bucket(key: tuple, groups_pdf: pd.DataFrame) -> pd.DataFrame:
        moments, errors = _to_moments(groups_pdf), []
        for group, held_out, pooled in zip(
            groups_pdf["group"],
            moments,
            _pool_leave_one_out(moments, out_of_bucket[key]),
        ):
            for train_moments in pooled:
                baseline = _rmse(
                    held_out, train_moments.mean[-1], np.zeros(len(input_cols))
                )
                for exponent in exponents:
                    rmse = _rmse(held_out, *train_moments.ridge(10.0**exponent))
                    errors.append(
                        (key[0], group, held_out.rows, exponent, rmse, baseline)
                    )
        return pd.DataFrame(errors)

    groups_df = bucketed_df.groupBy("kind", "bucket", "group").agg(*moment_aggs)
    return groups_df.groupBy("kind", "bucket").applyInPandas(
        evaluate_bucket, _ERROR_SCHEMA
    )


def _to_moments(pdf: pd.DataFrame) -> list[Moments]:
    means = map(np.array, pdf["mean"])
    covariances = map(np.stack, pdf["covariance"])
    return list(map(Moments, pdf["rows"], means, covariances))


def _pool_leave_one_out(
    moments: list[Moments], base: list[Moments]
) -> Iterator[list[Moments]]:
    """For each entry, yield all other moments pooled with ``base``, as a list of length 0 or 1."""

    def pool(acc: list[Moments], *items: Moments) -> list[Moments]:
        return [Moments.pooled([*acc, *items])] if acc or items else []

    prefixes = accumulate(moments[:-1], pool, initial=base)
    suffixes = reversed(list(accumulate(moments[:0:-1], pool, initial=[])))
    return (pool(prefix, *suffix) for prefix, suffix in zip(prefixes, suffixes))


def _rmse(moments: Moments, intercept: float, weights: np.ndarray) -> float:
    coeffs = np.append(weights, -1.0)
    bias = intercept + coeffs @ moments.mean
    variance = abs(coeffs @ moments.covariance @ coeffs)
    return float(np.sqrt(bias**2 + variance))
