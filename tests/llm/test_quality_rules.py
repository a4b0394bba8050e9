import random
import re
from collections import Counter
from itertools import combinations
from math import ceil

import numpy as np
import pytest
from pyspark.sql import functions as F

from rigline.llm.quality_rules import assess_quality, drop_low_quality
from rigline.llm.robust_covariance import RobustCovariance, chi_square_quantile
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    bag,
    make_document_rows,
    random_text,
    table,
    split_words,
)


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + k
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def with_symbols(seed):
    """Generate synthetic low-quality text with a high symbol ratio."""
    return random_text(seed, 100).replace(" ", "## ")


def test_quality_metrics_match_reference(spark):
    rng, parts = random.Random(0), [
        "a",
        "b",
        "A",
        "#",
        "<é😀>",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 150))) for _ in range(150)]
    repeated_text = random_text("half", 15)
    texts += [f"{repeated_text} {random_text(n, n)} {repeated_text}" for n in (29, 30)]
    texts += [random_text(0, 49), random_text(0, 50), "a a a a"]
    rows = make_document_rows(texts) + EDGE_CASE_ROWS
    actual = assess_quality(table(spark, rows)).collect()
    assert bag(row[:7] for row in actual) == bag(
        (row[0], *reference_quality_metrics(row[1] or "")) for row in rows
    )
    assert all(row["kept"] is False for row in actual if row["base_failed"])
    assert all(row["kept"] is not None for row in actual)


def test_uses_per_source_baseline_and_corpus_baseline_for_small_sources(spark):
    valid_rows = [
        *make_document_rows([random_text(n, 100) for n in range(60)], None, None),
        *make_document_rows(map(with_symbols, range(20)), "en", "markup", first_id=100),
        *make_document_rows(
            [random_text(n, 100) for n in range(60, 120)], "de", "books", first_id=200
        ),
        (300, random_text("alone", 100), "fr", "tiny"),
    ]
    outlier_rows = make_document_rows(
        [with_symbols("copy")] * 30, None, None, first_id=400
    )
    docs = table(
        spark, [*valid_rows, *outlier_rows, (500, with_symbols("alone"), "es", "tiny")]
    )
    actual = drop_low_quality(docs)
    assert actual.columns == docs.columns
    assert bag(row[:4] for row in actual.collect()) == bag(valid_rows)


def test_empty_table(spark):
    assert assess_quality(table(spark, [])).collect() == []


def test_covariance_estimate_is_robust_to_clustered_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4.0, 1.5], [1.5, 1.0]])
    inliers = rng.multivariate_normal([1, -1], covariance, 6000).tolist()
    outliers = rng.normal([-4, 6], 0.3, (2000, 2)).tolist()
    rows = [("clean", point) for point in inliers]
    rows += [("spoiled", point) for point in inliers + outliers]
    clean, contaminated = sorted(
        RobustCovariance(2).fit(make_noisy_points(spark, rows, 1e-4)).collect()
    )
    assert np.reshape(clean["covariance"], (2, 2)) == pytest.approx(
        covariance, rel=0.15
    )
    scatter = np.reshape(contaminated["covariance"], (2, 2))
    assert scatter / scatter[1, 1] == pytest.approx(covariance, rel=0.15)
    assert contaminated["centre"] == pytest.approx([1, -1], abs=0.15)


def make_noisy_points(spark, rows, variance):
    points = spark.createDataFrame(rows, "group STRING, vector ARRAY<DOUBLE>")
    return points.withColumn("noise", F.lit([variance] * 2))


def test_small_group_estimates_match_exhaustive_search(spark):
    rng = np.random.default_rng(1)
    estimator = RobustCovariance(2)
    groups = {}
    for size in range(1, 13):
        inliers = rng.multivariate_normal(
            [0, 0], [[1, 0.8], [0.8, 1]], ceil(0.6 * size)
        )
        groups[str(size)] = np.vstack(
            [inliers, rng.normal([9, -9], 4, (size - len(inliers), 2))]
        )
    rows = [
        (name, point) for name, points in groups.items() for point in points.tolist()
    ]

    def compute_covariance(subset, factor=1.0):
        return factor * np.cov(np.transpose(subset), bias=True) + 0.3 * np.eye(2)

    for name, _, centre, covariance in estimator.fit(
        make_noisy_points(spark, rows, 0.3)
    ).collect():
        subsets = combinations(groups[name], ceil(0.6 * int(name)))
        best = min(
            subsets, key=lambda subset: np.linalg.det(compute_covariance(subset))
        )
        assert centre == pytest.approx(np.mean(best, axis=0)), name
        assert covariance == pytest.approx(
            compute_covariance(best, estimator.consistency).ravel()
        )


def test_outlier_distance_decreases_smoothly_with_source_size(spark):
    rows = make_document_rows([random_text(n, 100) for n in range(300)])
    for size in (1, 5, 10, 19, 20, 40):
        rows += make_document_rows(
            [with_symbols(0)] * size, source=f"markup {size}", first_id=1000 * size
        )
    actual = (
        assess_quality(table(spark, rows))
        .filter("doc_id % 1000 = 0 AND doc_id > 0")
        .collect()
    )
    distances = [row["distance"] for row in sorted(actual)]
    assert (
        distances == sorted(distances, reverse=True)
        and distances[3] < 1.05 * distances[4]
    )
    assert [row["kept"] for row in sorted(actual)] == [False, *[True] * 5]


def test_rejects_multivariate_outlier_with_in_range_metrics(spark):
    def make_suffixed_text(seed, suffix_char, n_words):
        """Generate random text with a three-character suffix on the first `n_words` words."""
        return random_text(seed, 400).replace(" ", 3 * suffix_char + " ", n_words)

    # Word length and symbol count are strongly correlated in this source.
    rng = random.Random(0)
    inliers = [
        make_suffixed_text(n, "#", round(rng.triangular(100, 380))) for n in range(300)
    ]
    outlier = make_suffixed_text("odd", "x", 190)[::-1].replace(" ", "### ", 150)
    actual = sorted(
        assess_quality(table(spark, make_document_rows([*inliers, outlier]))).collect()
    )
    for name in ("word_chars", "n_symbols"):
        assert (
            min(row[name] for row in actual)
            < actual[-1][name]
            < max(row[name] for row in actual)
        )
    assert [row["kept"] for row in actual] == [*[True] * 300, False]


def test_chi_square_quantiles_match_published_values():
    actual = [chi_square_quantile(*case) for case in ((0.5, 2), (0.975, 4), (0.999, 1))]
    assert actual == pytest.approx([1.386, 11.143, 10.828], abs=1e-3)
