"""Sharded, additive NumPy computations over groups of any size."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from rigline.operators.keyed import attach

# A shard's result array can be much larger than the shard, so limit how many are in memory at once.
SHARDS_PER_BATCH = 128
_SHARD_FIELDS = ("values", "first", "size", "seed")


class Shard(NamedTuple):
    """A slice of a group's ``values`` starting at offset ``first_row``, with a per-group ``seed``."""

    values: np.ndarray
    first_row: int
    group_rows: int
    seed: int


def sum_over_shards(
    df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    work: Callable[[Shard], np.ndarray],
    *,
    size: str,
    row_id: str,
    shard_rows: int,
) -> DataFrame:
    """Apply ``work`` to each shard and return one row per key with the element-wise ``sums``.

    ``size`` names a key column that holds the group's row count. Each group is split by a hash of
    ``row_id`` into shards of about ``shard_rows`` rows. A shard holds the double-typed ``columns``
    as a matrix with sorted rows.
    """

    def compute_shard_sums(shard_df: DataFrame) -> DataFrame:
        values = F.concat(*(F.col("_rows")[name] for name in columns))
        fields = (values, F.col("_first"), F.col(size), F.xxhash64(*key))
        shard_struct = F.struct(
            *(field.alias(name) for field, name in zip(fields, _SHARD_FIELDS))
        )
        schema = StructType(list(shard_df.select(*key).schema)).add(
            "sums", ArrayType(DoubleType())
        )
        return (
            shard_df.groupBy(*key, "_first")
            .agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("_rows"))
            .select(*key, shard_struct.alias("_shard"))
            .mapInArrow(partial(work_in_batches, work, len(columns)), schema)
        )

    needs_sharding = F.col(size) > shard_rows
    shard_id = F.pmod(F.xxhash64(row_id), F.ceil(F.col(size) / shard_rows))
    sharded = df.where(needs_sharding).withColumn("_shard", shard_id)
    row_offset = F.sum("count").over(
        Window.partitionBy(*key).orderBy("_shard")
    ) - F.col("count")
    shard_offsets = (
        sharded.groupBy(*key, "_shard")
        .count()
        .select(*key, "_shard", row_offset.alias("_first"))
    )
    multi_shard_sums = (
        compute_shard_sums(attach(sharded, shard_offsets, [*key, "_shard"]))
        .select(*key, F.posexplode_outer("sums").alias("_place", "_sum"))
        .groupBy(*key, "_place")
        .agg(F.sum("_sum").alias("_sum"))
        .groupBy(*key)
        .agg(
            F.sort_array(F.collect_list(F.struct("_place", "_sum")))["_sum"].alias(
                "sums"
            )
        )
    )
    # Single-shard groups already have their final array, so skip the explode and re-aggregation.
    return compute_shard_sums(
        df.where(~needs_sharding).withColumn("_first", F.lit(0))
    ).union(multi_shard_sums)


def work_in_batches(
    work: Callable[[Shard], np.ndarray], width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each row's ``_shard`` (``width`` columns wide) with the ``sums`` from ``work``."""
    for batch in batches:
        for start in range(0, len(batch), SHARDS_PER_BATCH):
            sub_batch = batch.slice(start, SHARDS_PER_BATCH)
            flat_values, *metadata = map(sub_batch["_shard"].field, _SHARD_FIELDS)
            offsets, sizes, seeds = (field.to_pylist() for field in metadata)
            matrices = (
                values.reshape(width, -1).T
                for values in flat_values.to_numpy(zero_copy_only=False)
            )
            results = list(
                map(work, map(Shard, matrices, offsets, sizes, map(abs, seeds)))
            )
            sums = pa.array(results, pa.list_(pa.float64()), from_pandas=True)
            yield sub_batch.drop_columns("_shard").append_column("sums", sums)
