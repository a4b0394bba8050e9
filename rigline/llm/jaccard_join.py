"""Exact Jaccard self-join on word shingles using count-vector R-trees.

1. Documents with identical shingles are deduplicated into one set.
2. Similar sets share a signature (a group of rare shingles), so each signature defines a *bucket*.
3. Each bucket's count vectors are joined using R-trees, in *tiles* of bounded size. Candidate pairs
   are never shuffled. Each set is assigned to a bounded-size *cell* with its likely matches, and a
   candidate pair only routes its two sets to the corresponding *cell pair*.
4. Each cell pair receives its sets' texts once, regenerates the candidate pairs, and verifies them.

Connected components need only a small subset of the edges. In an oversized bucket, all sets are
first compared with a few pivots; then only sets outside the bucket's largest component are compared
with the rest. A large group of near-duplicates therefore takes linear work. Sets that are all
similar but below the threshold still take quadratic work, distributed across tiles.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigline.llm.batches import Columns, flatten_bytes, map_groups
from rigline.llm.columns import (
    row_key,
    select_documents,
    hash_to_uniform,
    sanitize_text,
)
from rigline.llm.count_tree import (
    BOTH,
    GROUPS,
    LEFT,
    RIGHT,
    CountTree,
    count_vector,
    meets_jaccard_threshold,
)
from rigline.llm.overlaps import SharedTokenBitsets, union_components
from rigline.llm.shingles import (
    SimilarityConfig,
    profile_shingle_sets,
    compute_shingle_sets,
)
from rigline.operators.components import connected_components
from rigline.operators.keyed import attach
from rigline.sources.scratch import LoopState, stage, stage_with_cleanup

_NUM_PIVOTS = 8
_CANDIDATE_SCHEMA = "set_id BIGINT, label BIGINT, part BIGINT, other BIGINT"
_EDGE_SCHEMA = "a BIGINT, b BIGINT, jaccard DOUBLE"


def find_similar_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, its component's minimum ID.

    ``same_as`` is the minimum ID with an identical shingle set. A text with no words matches
    nothing. Duplicate rows get the same result. A row with a null ID still connects other rows but
    contributes no ID. Shingles are compared as 64-bit fingerprints.

    Null text has no words, texts are never truncated, and the threshold is inclusive. Other
    columns are ignored regardless of name. Empty input yields an empty result.
    """
    components = stage_with_cleanup(
        docs.sparkSession, lambda: _assign_components(docs, similarity)
    )
    return components.select("row.doc_id", "n_shingles", "component_id", "same_as")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the full row with the minimum ID per component of :func:`find_similar_components`."""
    components = stage_with_cleanup(
        docs.sparkSession, lambda: _assign_components(docs, similarity)
    )
    return select_documents(docs, components.filter("is_first"))


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each similar pair of distinct sets once, as ``left_id``, ``right_id`` and ``jaccard``.

    A set is identified by its minimum document ID (``same_as`` in :func:`find_similar_components`).
    """

    def build_pairs() -> DataFrame:
        texts = docs.select(row_key(), sanitize_text().alias("text"))
        _, sets = _deduplicate_shingle_sets(texts, similarity)
        postings = _build_postings(sets, similarity).withColumn(
            "label", F.col("set_id")
        )
        candidates = stage(
            _generate_candidates(
                postings, F.lit(True), F.col("n"), F.lit(0), similarity
            )
        )
        edges = _links(
            candidates,
            _fetch_set_texts(candidates, sets, texts),
            similarity,
            spanning=False,
        )
        for endpoint in ("a", "b"):
            ids = sets.select(
                F.col("set_id").alias(endpoint),
                F.col("row.doc_id").alias(f"{endpoint}_id"),
            )
            edges = attach(edges, ids, [endpoint])
        ids = F.array_sort(F.array("a_id", "b_id"))
        return edges.select(
            ids[0].alias("left_id"), ids[1].alias("right_id"), "jaccard"
        )

    return stage_with_cleanup(docs.sparkSession, build_pairs)


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = docs.select(row_key(), sanitize_text().alias("text"))
    members, sets = _deduplicate_shingle_sets(texts, similarity)
    labelled_sets = _join_component_labels(
        sets.select("set_id", "digest", "row"),
        _find_component_roots(texts, sets, similarity),
    )
    representatives = labelled_sets.groupBy("label").agg(_min_row_key().alias("leader"))
    set_components = attach(
        labelled_sets, representatives, ["label"]
    ).withColumnRenamed("row", "twin")
    component_key = F.coalesce("leader", "row")
    exact_match_key = F.coalesce("twin", "row")
    return attach(members, set_components, ["digest"], "left").select(
        "row",
        F.col("size").alias("n_shingles"),
        component_key["doc_id"].alias("component_id"),
        exact_match_key["doc_id"].alias("same_as"),
        (component_key == F.col("row")).alias("is_first"),
    )


def _find_component_roots(
    texts: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute the connected components of the sets from a spanning subset of the edges."""
    postings = _build_postings(sets, similarity)
    is_oversized = F.col("n") > similarity.tile_sets
    oversized_postings = postings.filter(is_oversized)

    is_pivot = ~is_oversized | (F.col("draw") * F.col("n") < _NUM_PIVOTS)
    n_non_pivots = F.when(is_oversized, F.col("n")).otherwise(0)
    initial_postings = postings.withColumn("label", F.col("set_id"))
    pivot_candidates = stage(
        _generate_candidates(
            initial_postings, is_pivot, F.lit(1), n_non_pivots, similarity
        )
    )
    set_texts = _fetch_set_texts(
        pivot_candidates.select("set_id").union(oversized_postings.select("set_id")),
        sets,
        texts,
    )
    roots = connected_components(
        _links(pivot_candidates, set_texts, similarity), "a", "b"
    )
    if oversized_postings.isEmpty():
        return roots

    labelled_postings = stage(_join_component_labels(oversized_postings, roots))
    component_sizes = labelled_postings.groupBy("bucket", "label").count()
    largest = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "label")).alias("largest")
    )
    is_outside = F.col("label") != F.col("largest.label")
    n_inside = F.col("largest.count")
    remaining_candidates = _generate_candidates(
        attach(labelled_postings, largest, ["bucket"]),
        is_outside,
        F.col("n") - n_inside,
        n_inside,
        similarity,
    )
    edges = _links(remaining_candidates, set_texts, similarity).select("a", "b")
    return connected_components(edges.union(roots), "a", "b")


def _min_row_key() -> Column:
    return F.min_by("row", F.struct(F.col("row.doc_id").isNull(), "row"))


def _join_component_labels(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = attach(df, roots.toDF("set_id", "label"), ["set_id"], "left")
    return joined.withColumn("label", F.coalesce("label", "set_id"))


def _deduplicate_shingle_sets(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's set digest, and the distinct non-empty sets with their minimum row keys."""
    state = LoopState()
    profiles = state.replace(profile_shingle_sets(texts, similarity))
    members = stage(profiles.select("row", "size", "digest"))
    profile_aggs = [
        F.first(name).alias(name) for name in ("size", "counts", "signatures")
    ]
    sets = (
        profiles.filter("size > 0")
        .groupBy("digest")
        .agg(_min_row_key().alias("row"), *profile_aggs)
    )
    # Materialize the generated IDs immediately so a task retry cannot change them later.
    return members, state.replace(
        sets.withColumn("set_id", F.monotonically_increasing_id())
    )


def _build_postings(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each set with its count vector and ``cell``, once per ``bucket`` of ``n`` > 1 sets."""
    entries = sets.select("set_id", F.explode("signatures").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    buckets_by_set = (
        attach(entries, buckets, ["bucket"])
        .groupBy("set_id")
        .agg(F.collect_list(F.struct("n", "bucket")).alias("buckets"))
    )
    # Near-duplicates share their largest bucket. Split it by set size, floored at tile_sets per set.
    largest_bucket = F.array_max("buckets")
    n_cells = (
        largest_bucket["n"]
        * F.greatest("size", F.lit(similarity.tile_sets))
        / similarity.cell_shingles
    )
    cell = F.xxhash64(largest_bucket["bucket"], F.floor(F.col("draw") * n_cells))
    count_vectors = sets.select(
        "set_id", "size", "counts", hash_to_uniform("digest").alias("draw")
    )
    candidates = stage(
        count_vectors.join(buckets_by_set, "set_id").withColumn("cell", cell)
    )
    return candidates.select("*", F.inline("buckets")).drop("buckets")


def _generate_candidates(
    postings: DataFrame,
    is_probe: Column,
    n_probes: Column,
    n_non_probes: Column,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Search each bucket for pairs containing a probe set; two non-probe sets are not compared."""
    n_probe_parts, n_non_probe_parts = (
        F.ceil(n / similarity.tile_sets) for n in (n_probes, n_non_probes)
    )
    salt = hash_to_uniform("draw")
    part = F.floor(
        F.when(is_probe, salt * n_probe_parts).otherwise(
            n_probe_parts + salt * n_non_probe_parts
        )
    )
    n_paired_parts = F.when(is_probe, n_probe_parts + n_non_probe_parts).otherwise(
        n_probe_parts
    )
    tiles = postings.filter(n_probe_parts > 0).select(
        *("bucket", "set_id", "label", "cell", "size", "counts"),
        part.alias("part"),
        F.explode(F.sequence(F.lit(0), n_paired_parts - 1)).alias("other"),
    )
    search = partial(_search_tiles, similarity=similarity)
    candidates = map_groups(
        _add_pair_key(tiles),
        ["bucket", "low", "high"],
        search,
        _CANDIDATE_SCHEMA,
        "counts",
    )
    return candidates.distinct()


def _fetch_set_texts(
    requested_sets: DataFrame, sets: DataFrame, texts: DataFrame
) -> DataFrame:
    """Fetch one text per requested set. This is the only shuffle of all texts."""
    row_keys = sets.select("set_id", "row").join(
        requested_sets.select("set_id"), "set_id", "left_semi"
    )
    return stage(
        texts.join(row_keys, "row").dropDuplicates(["row"]).select("set_id", "text")
    )


def _links(
    candidates: DataFrame,
    set_texts: DataFrame,
    similarity: SimilarityConfig,
    spanning: bool = True,
) -> DataFrame:
    cell_pairs = _add_pair_key(attach(candidates, set_texts, ["set_id"]))
    verify = partial(_verify_candidates, similarity=similarity, spanning=spanning)
    return map_groups(cell_pairs, ["low", "high"], verify, _EDGE_SCHEMA, "text")


def _add_pair_key(df: DataFrame) -> DataFrame:
    """Replace ``part`` and ``other`` with a sorted (``low``, ``high``) key and the row's side."""
    part, other = F.col("part"), F.col("other")
    side = F.when(part < other, LEFT).when(part > other, RIGHT).otherwise(BOTH)
    pair_columns = {
        "low": F.least(part, other),
        "high": F.greatest(part, other),
        "side": side,
    }
    return df.withColumns(pair_columns).drop("part", "other")


def _search_tiles(
    batch: pa.RecordBatch, tiles: np.ndarray, similarity: SimilarityConfig
) -> Columns:
    sides, sizes, labels = (
        batch[name].to_numpy() for name in ("side", "size", "label")
    )
    tree = CountTree(
        tiles, sides, sizes, flatten_bytes(batch["counts"])[0].reshape(-1, GROUPS)
    )
    cells, cell_indices = np.unique(batch["cell"].to_numpy(), return_inverse=True)
    candidate_keys = set()
    for a, b in tree.candidates(similarity.threshold):
        labels_differ = labels[a] != labels[b]
        for source, target in (
            (a[labels_differ], b[labels_differ]),
            (b[labels_differ], a[labels_differ]),
        ):
            candidate_keys.update(
                np.unique(source * len(cells) + cell_indices[target]).tolist()
            )
    row_indices, target_cell_indices = np.divmod(
        np.fromiter(candidate_keys, np.int64), len(cells)
    )
    return [
        *(batch[name].take(row_indices) for name in ("set_id", "label", "cell")),
        cells[target_cell_indices],
    ]


def _verify_candidates(
    batch: pa.RecordBatch,
    meetings: np.ndarray,
    similarity: SimilarityConfig,
    spanning: bool,
) -> Columns:
    """Return all verified edges or, if ``spanning``, one from each label to its component's minimum.

    ``meetings`` identifies the cell pair that each row belongs to.
    """
    sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
    threshold = similarity.threshold
    sizes = np.array([*map(len, sets)])
    counts = np.array([*map(count_vector, sets)])
    labels, nodes = np.unique(batch["label"].to_numpy(), return_inverse=True)
    bitsets = SharedTokenBitsets(sets, meetings)
    roots = np.arange(len(labels))
    edges = []
    for a, b in CountTree(meetings, batch["side"].to_numpy(), sizes, counts).candidates(
        threshold
    ):
        roots_differ = roots[nodes[a]] != roots[nodes[b]]
        a, b = a[roots_differ], b[roots_differ]
        overlaps = bitsets.overlaps(a, b)
        size_sums = sizes[a] + sizes[b]
        is_match = meets_jaccard_threshold(overlaps, size_sums, threshold)
        a, b = nodes[a[is_match]], nodes[b[is_match]]
        if spanning:
            union_components(roots, a, b)
        else:
            edges.append(
                (labels[a], labels[b], (overlaps / (size_sums - overlaps))[is_match])
            )
    if not spanning:
        return [np.concatenate(column) for column in zip(*edges)]
    non_roots = np.flatnonzero(roots != np.arange(len(labels)))
    return [labels[non_roots], labels[roots[non_roots]], [None] * len(non_roots)]
