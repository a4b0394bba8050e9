import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from rigline.llm.count_tree import BOTH, LEFT, RIGHT, CountTree, count_vector
from rigline.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_components,
    find_similar_pairs,
)
from rigline.llm.overlaps import SharedTokenBitsets
from rigline.llm.queries import NEAR_DUPLICATE_SIMILARITY
from rigline.llm.shingles import SimilarityConfig, signatures
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    bag,
    replace_random_words,
    make_document_rows,
    random_text,
    table,
    split_words,
)

# Use tiny tiles and cells so that a few dozen texts exercise the splitting of large groups.
SMALL_TILE_SIMILARITY = SimilarityConfig(
    2, 80, frequency_cells=64, tile_sets=4, cell_shingles=200
)


def shingles(text, width):
    words = split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def meets_jaccard_threshold(a, b, similarity):
    return bool(a) and 100 * len(a & b) >= similarity.min_percent * len(a | b)


def reference_jaccard_clusters(rows, similarity):
    sets = [shingles(row[1], similarity.shingle_words) for row in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if labels[i] != labels[j] and meets_jaccard_threshold(
            sets[i], sets[j], similarity
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for row, shingle_set, label in zip(rows, sets, labels):
        ids = [
            other[0]
            for other, other_label in zip(rows, labels)
            if other_label == label and other[0] is not None
        ]
        yield row[0], len(shingle_set), min(ids, default=None)


def make_chained_near_duplicates():
    """Build rows by lightly editing earlier texts, producing long chains and borderline pairs."""
    rng = random.Random(3)
    texts = [random_text(n, 45) for n in range(2)]
    for n in range(120):
        texts.append(
            replace_random_words(rng.choice(texts), n, rng.choice([0, 1, 2, 3, 3, 4]))
        )
    rng.shuffle(texts)
    return make_document_rows(texts)


def make_boundary_rows():
    words = random_text("border", 102).split()
    texts = [" ".join(words[:length]) for length in (102, 92, 81)]
    texts += [
        "one",
        "ONE",
        "one two",
        "one\ntwo",
        "two one",
        "one one one",
        "one one one one",
        "É",
        "é",
    ]
    return (
        make_document_rows(
            [*texts, replace_random_words(random_text("long", 60_000), 0, 100)]
        )
        + EDGE_CASE_ROWS
    )


@pytest.mark.parametrize(
    ("rows", "similarity"),
    [
        (make_boundary_rows(), NEAR_DUPLICATE_SIMILARITY),
        (make_chained_near_duplicates(), SMALL_TILE_SIMILARITY),
        ([], NEAR_DUPLICATE_SIMILARITY),
    ],
    ids=["borders and odd rows", "crowded buckets", "empty table"],
)
def test_components_match_all_pairs_reference(spark, rows, similarity):
    result_df = find_similar_components(table(spark, rows), similarity).drop("same_as")
    assert bag(result_df.collect()) == bag(reference_jaccard_clusters(rows, similarity))


def test_each_similar_pair_of_distinct_sets_is_reported_once(spark):
    rows = make_chained_near_duplicates()
    ids = {shingles(text, 2): doc_id for doc_id, text, *_ in reversed(rows)}
    similar_pairs = [
        (a, b)
        for a, b in combinations(ids, 2)
        if meets_jaccard_threshold(a, b, SMALL_TILE_SIMILARITY)
    ]
    expected = [
        (*sorted([ids[a], ids[b]]), len(a & b) / len(a | b)) for a, b in similar_pairs
    ]
    assert bag(
        find_similar_pairs(table(spark, rows), SMALL_TILE_SIMILARITY).collect()
    ) == bag(expected)


def test_drop_near_duplicates_keeps_first_per_cluster_and_all_empty_texts(spark):
    text = random_text(0, 300)
    rows = make_document_rows(
        [replace_random_words(text, 0, 2), text, random_text(1, 300), "", None]
    )
    docs = table(spark, rows + rows[:1])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row["doc_id"] for row in deduped_df.collect()) == [0, 2, 3, 4]


@pytest.mark.parametrize("percent", [30, 80, 90])
def test_sets_at_similarity_threshold_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    for union_size in [*range(10, 400)] * 3:
        tokens = rng.integers(-(2**63), 2**63, union_size)
        n_shared = -(-union_size * percent // 100)
        split_index = rng.choice([n_shared, rng.integers(n_shared, union_size + 1)])
        sets = tokens[:split_index], np.concatenate(
            [tokens[:n_shared], tokens[split_index:]]
        )
        assert np.intersect1d(
            *(signatures(token_set, token_set % 3, percent) for token_set in sets)
        ).size


def test_count_tree_returns_exactly_the_pairs_meeting_overlap_bound():
    rng = np.random.default_rng(0)
    tokens = rng.integers(2**62, size=60)
    sets = [tokens[rng.random(60) < 0.9] for _ in range(150)]
    join_ids = rng.integers(3, size=150)
    sides = rng.choice([LEFT, RIGHT, BOTH], 150)
    sizes = np.array([*map(len, sets)])
    counts = np.array([*map(count_vector, sets)])
    batches = CountTree(join_ids, sides, sizes, counts).candidates(Fraction(9, 10))
    actual = sorted(tuple(sorted(pair)) for a, b in batches for pair in zip(a, b))
    expected = [
        (i, j)
        for i, j in combinations(range(150), 2)
        if join_ids[i] == join_ids[j] and sides[i] | sides[j] == BOTH
        if 19 * np.minimum(counts[i], counts[j]).sum() >= 9 * (sizes[i] + sizes[j])
    ]
    assert actual == expected and 0 < len(actual) < 500


def test_bitset_overlaps_match_set_intersections_within_groups(monkeypatch):
    monkeypatch.setattr("rigline.llm.overlaps._WORDS_AT_ONCE", 50)
    rng = np.random.default_rng(0)
    tokens = rng.integers(-(2**63), 2**63, 300)
    groups = np.sort(rng.integers(12, size=40))
    sets = [tokens[rng.random(300) < rng.choice([0.01, 0.5, 1])] for _ in groups]
    pairs = [(i, j) for i, j in combinations(range(40), 2) if groups[i] == groups[j]]
    expected = [len({*sets[i]} & {*sets[j]}) for i, j in pairs]
    assert (
        SharedTokenBitsets(sets, groups).overlaps(*np.transpose(pairs)).tolist()
        == expected
    )
