"""Range partitioning with boundaries derived from precomputed row counts.

``repartitionByRange`` evaluates its entire input, including all columns, one or two extra times
just to sample the keys. When row counts per key are available, sampling those works equally well.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from rigline.functions.columns import column
from rigline.operators.search import add_search_rank

# Name of the column that holds each row's partition ID.
PARTITION_COLUMN = "_part"

# Sample sizes match those of Spark's own range partitioner.
_SAMPLES_PER_PARTITION = 100
_MAX_SAMPLES = 1_000_000


@dataclass(frozen=True)
class Ranges:
    """A partitioning of a key into ``parts`` ranges.

    ``cuts`` is a single row listing the lower bound of every range except the first.
    """

    key: Sequence[str]
    cuts: DataFrame
    parts: int

    @classmethod
    def of(
        cls, counts: DataFrame, key: Sequence[str], total_rows: int, max_partitions: int
    ) -> "Ranges":
        """Build up to ``max_partitions`` ranges with similar row counts.

        ``total_rows`` is the sum of the ``count`` column. Sampling only affects how balanced the
        ranges are: every key falls in exactly one range, even if it is missing from ``counts``.
        """
        rows_per_sample = total_rows / min(
            _SAMPLES_PER_PARTITION * max_partitions, _MAX_SAMPLES
        )
        key_type = counts.select(*map(column, key)).schema.toNullable()
        sampled_keys = counts.filter(
            F.rand(0) * rows_per_sample < F.col("count")
        ).select(
            F.struct(*map(column, key)).cast(key_type).alias("key"),
            F.greatest("count", F.lit(rows_per_sample)).alias("weight"),
        )
        sample = sampled_keys.repartition(1).sortWithinPartitions("key").toArrow()
        weights = sample["weight"].to_numpy()
        partition_ids = (
            (np.cumsum(weights) - weights / 2) * max_partitions // weights.sum()
        )
        boundaries = (
            sample["key"]
            .combine_chunks()
            .take(np.flatnonzero(np.diff(partition_ids)) + 1)
        )
        boundary_table = pa.table(
            {"cuts": pa.ListArray.from_arrays([0, len(boundaries)], boundaries)}
        )
        schema = StructType().add("cuts", ArrayType(key_type))
        return cls(
            key,
            counts.sparkSession.createDataFrame(boundary_table, schema),
            len(boundaries) + 1,
        )

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition rows by key range and add the partition ID as :data:`PARTITION_COLUMN`.

        A window or aggregation whose key includes this column needs no further shuffle.
        """
        helper_cols = {
            "_cuts": self.cuts.scalar(),
            "_key": F.struct(*map(column, self.key)),
        }
        ranked = add_search_rank(
            df.withColumns(helper_cols), "get(_cuts, {})", "_key", self.parts - 1
        )
        with_partition_id = ranked.drop(*helper_cols).withColumnRenamed(
            "_rank", PARTITION_COLUMN
        )
        return with_partition_id.repartitionById(self.parts, PARTITION_COLUMN)
