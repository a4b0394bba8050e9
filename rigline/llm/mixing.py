"""Mixing sources to target weights, in built-in expressions only.

1. The word budget is shared by weight. What a source cannot supply is shared among the others.
2. A source's documents are laid end to end in a seeded order, epoch after epoch, up to its target.
   That stream is cut into blocks, whose number is the source's exact quota.
3. A splitting tree deals the quotas out to the shards, as disjoint ranges of draws.
4. A permutation pairs the draws with the blocks, and each shard shuffles its own documents.

The plan is made from ids and sizes alone. Texts move only when it is applied.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigline.functions.aggregates import sum_or_zero
from rigline.functions.columns import quoted
from rigline.llm.columns import (
    WORD_PATTERN,
    wrap_documents_with_key,
    explode_copies,
    row_key,
    sanitize_text,
)
from rigline.llm.splitting_tree import assign_draws_to_shards
from rigline.operators.keyed import attach
from rigline.operators.ordered import range_partition_series, gapless_index
from rigline.operators.rows import nulls_last
from rigline.sources.scratch import stage

# A prime above any quota, so that multiplying by it permutes the numbers below the quota.
_STRIDE = 999_999_999_999_999_989
# A source's stream is summed in 256 regions of 256 stretches, so no task gets a whole source.
_SPLIT_BITS = 8


@dataclass(frozen=True)
class MixConfig:
    """The recipe of a mix.

    ``weights`` maps sources to weights, and an unlisted source gets none. A sequence is instead
    dealt to the sources in turn, in code point order with null last. The mix has ``budget`` times
    the words of the corpus, but repeats no document more than ``max_epochs`` times. It has
    ``min_shards`` shards, or as many more as keep them at ``shard_words``.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 1
    block_words: int = 4096
    shard_words: int = 1 << 24
    min_shards: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget < 0:
            raise ValueError("A mix needs weights and a budget, none of them negative.")
        if (
            min(self.max_epochs, self.block_words, self.shard_words, self.min_shards)
            < 1
        ):
            raise ValueError(
                "Epochs, block size, shard size and shards must be positive."
            )


def build_mix_report(docs: DataFrame, mix: MixConfig) -> DataFrame:
    """What the mix takes of each document, without moving any text.

    Returns ``doc_id``, its ``size`` in words, its source's ``source_size`` and ``target``, the
    words ``taken`` with repeats counted, and the ``shards`` that get a copy. Documents are taken
    whole, so a source misses its target by half a document at most. Null is a source of its own,
    and documents without words are never taken. Repeated rows all count and are taken together.
    The result depends on the rows and the recipe only, and there may be any number of sources.
    Texts of any length count whole, other columns are ignored whatever they are called, and an
    empty table gives an empty result.
    """
    placed = _assign_shards(docs, mix)[0].groupBy(
        "row", "size", "copies", "source_size", "target"
    )
    taken = placed.agg(F.sort_array(F.collect_list("shard")).alias("shards"))
    words = (F.col("size") * F.size("shards")).alias("taken")
    rows = explode_copies(taken)
    return rows.select("row.doc_id", "size", "source_size", "target", words, "shards")


def mix_sources(
    docs: DataFrame, mix: MixConfig, shard_column: str | None = None
) -> DataFrame:
    """The mix of :func:`mix_report`: the rows with all their columns, as often as they are taken.

    Each shard is the partition of the same number, in shuffled order. That number is added, or
    replaces a column, if ``shard_column`` is given.
    """
    placements, shards = _assign_shards(docs, mix)
    document = F.col("document")
    if shard_column is not None:
        document = document.withField(quoted(shard_column), F.col("shard"))
    return (
        wrap_documents_with_key(docs, _row_key())
        .join(
            placements.filter("shard IS NOT NULL").select("row", "epoch", "shard"),
            "row",
        )
        .repartitionById(shards, F.col("shard").cast("int"))
        .sortWithinPartitions(F.xxhash64(F.lit(mix.seed), "epoch", "row"))
        .select(document.alias("document"))
        .select("document.*")
    )


def _source_column() -> Column:
    return F.col("source").cast("string")


def _row_key() -> Column:
    return row_key(_source_column())


def _assign_shards(docs: DataFrame, mix: MixConfig) -> tuple[DataFrame, int]:
    """One row per document and ``epoch`` with its ``shard``, and the number of shards.

    Both columns are null for a document that is never taken.
    """
    size = (
        F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    sizes = stage(docs.select(_row_key(), _source_column().alias("source"), size))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = stage(
        gapless_index(
            *range_partition_series(totals, [], nulls_last("source")), "source_no"
        )
    )

    budget = mix.budget * numbered.agg(sum_or_zero("source_size")).first()[0]
    sources = _with_quotas(numbered, mix, budget)
    shards = max(mix.min_shards, math.ceil(budget / mix.shard_words))
    draws = stage(assign_draws_to_shards(sources, shards, mix.seed))

    streams = attach(_with_midpoints(sizes, mix.seed), sources, ["source"])
    return _with_draws(streams, mix).join(draws, ["source_no", "draw"], "left"), shards


def _weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        return F.lit([float(weight) for weight in weights])[
            F.col("source_no") % len(weights)
        ]
    listed = F.from_json(
        F.lit(
            json.dumps(
                {name: weight for name, weight in weights.items() if name is not None}
            )
        ),
        "MAP<STRING, DOUBLE>",
    )
    of_null = F.when(F.col("source").isNull(), float(weights.get(None, 0)))
    return F.coalesce(of_null, F.try_element_at(listed, F.col("source")), F.lit(0.0))


def _with_quotas(sources: DataFrame, mix: MixConfig, budget: float) -> DataFrame:
    """Each source's ``target`` in words and ``quota`` in blocks.

    What the sources that run out at some level of words per weight leave of the budget gives the
    next level. That is Newton's method on a concave function, and rises to the answer in few steps.
    """
    supply = F.col("source_size") * mix.max_epochs
    weight = _weight(mix.weights)
    level = 0.0
    while True:
        runs_out = supply <= level * weight
        # Decimals add up to the same in any order.
        parts = [
            F.when(runs_out, supply),
            F.when(~runs_out, weight.cast("decimal(38, 18)")),
        ]
        spent, sharing = sources.agg(*map(sum_or_zero, parts)).first()
        if not sharing or (higher := (budget - spent) / float(sharing)) <= level:
            break
        level = higher
    target = F.least(supply, level * weight)
    return sources.withColumns(
        {"target": target, "quota": F.ceil(target / mix.block_words)}
    )


def _with_midpoints(sizes: DataFrame, seed: int) -> DataFrame:
    """Each distinct row with the ``midpoint`` of its words in one epoch of its source's stream."""
    order = F.xxhash64(F.lit(seed), "row")
    region, stretch = (
        F.shiftright(order, 64 - depth * _SPLIT_BITS) for depth in (1, 2)
    )
    path = ["source", "region", "stretch"]
    rows = sizes.withColumns({"region": region, "stretch": stretch})

    words = F.col("size") * F.col("copies")
    within = (
        F.sum(words).over(Window.partitionBy(path).orderBy(order, "row")) - words / 2
    )
    distinct = rows.groupBy(*path, "row", "size").agg(F.count("*").alias("copies"))
    placed = distinct.withColumn("midpoint", within)
    for *parent, part in (path, path[:-1]):
        parts = rows.groupBy(*parent, part).agg(F.sum("size").alias("words"))
        before = F.sum("words").over(Window.partitionBy(parent).orderBy(part)) - F.col(
            "words"
        )
        starts = parts.select(*parent, part, before.alias("before"))
        placed = attach(placed, starts, [*parent, part])
        placed = placed.withColumn(
            "midpoint", F.col("midpoint") + F.col("before")
        ).drop("before")
    return placed


def _with_draws(streams: DataFrame, mix: MixConfig) -> DataFrame:
    """One row per epoch that reaches a document's midpoint, with the ``draw`` of its block."""
    epochs = F.ceil(
        F.try_divide(F.col("target") - F.col("midpoint"), F.col("source_size"))
    )
    is_taken = (F.col("size") > 0) & (epochs > 0)
    epoch = F.explode_outer(F.when(is_taken, F.sequence(F.lit(0), epochs - 1)))
    block = F.floor(
        (F.col("epoch") * F.col("source_size") + F.col("midpoint")) / mix.block_words
    )
    permuted = block.cast("decimal(19)") * _STRIDE + F.xxhash64(
        F.lit(mix.seed), "source"
    )
    # Documents that are not taken get draws that match nothing and spread over all tasks.
    unmatched = -1 - F.shiftrightunsigned(F.xxhash64("row"), 1)
    draw = F.coalesce(
        F.pmod(permuted, F.greatest("quota", F.lit(1))).cast("long"), unmatched
    )
    return streams.withColumn("epoch", epoch).withColumn("draw", draw)
