"""Quality rules: two fixed limits, then robust outliers within each language and source.

Everything here is a built-in expression. The texts are measured once, and the estimates are fitted
on a staged table of a few numbers per document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rigline.functions.columns import column, field, alias_columns
from rigline.llm.columns import (
    WORD_PATTERN,
    wrap_documents_with_key,
    let,
    row_key,
    exclude_shadowed_columns,
    sanitize_text,
)
from rigline.llm.robust_covariance import RobustCovariance, chi_square_quantile
from rigline.operators.keyed import attach
from rigline.sources.scratch import stage, stage_with_cleanup

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _anscombe_rate(events: str, trials: str) -> tuple[str, str]:
    """A share in Anscombe's transform, and its sampling variance, which is the same at any share.

    No events in a long text lie lower than none in a short one, so even zeros have a spread.
    """
    return (
        f"asin(sqrt(({events} + 3 / 8) / ({trials} + 3 / 4)))",
        f"1 / (4 * ({trials}) + 2)",
    )


# The transformed statistics, each with the variance that comes from counting in a finite text.
_STATISTICS = (
    ("ln(word_chars / n_words)", "1 / word_chars"),
    _anscombe_rate("n_symbols", "n_symbols + n_words"),
    _anscombe_rate("n_dup_lines", "n_lines"),
    # One repeat is two windows of three words.
    _anscombe_rate("n_repeat_words / 6", "n_words / 6"),
)


@dataclass(frozen=True)
class QualityRules:
    """What a document must meet.

    It fails outright with fewer than ``min_words`` words, or with more than ``max_repeat_percent``
    of them in repeated three-word windows. Otherwise it must lie inside the ellipsoid that would
    hold the share ``coverage`` of its language and source if these were normally distributed.
    Every language and source borrows the weight of ``prior_documents`` from the whole corpus, so a
    few odd documents cannot vouch for themselves, while a source of them is its own yardstick.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    coverage: float = 0.9999
    prior_documents: float = 50.0

    def __post_init__(self) -> None:
        if self.min_words < 1 or self.prior_documents < 0:
            raise ValueError(
                "min_words must be positive, and prior_documents not negative."
            )
        if not 0 < self.coverage < 1:
            raise ValueError("coverage must lie between 0 and 1.")


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Measure every document, and say whether the rules keep it.

    Returns ``keep`` and

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (of ``#*$%&|<>``);
    - ``n_dup_lines``: lines with a word that equal an earlier line;
    - ``n_repeat_words``: words in three-word windows that occur twice or more;
    - ``base_failed``: whether a fixed limit is broken, as by every null or empty text;
    - ``kept``, and the Mahalanobis ``distance``, which is null where a fixed limit is broken.

    Null is a language and a source like any other. Repeated rows all count and get one verdict.
    Texts of any length are measured whole, and a document right on the border is kept. Other
    columns are ignored whatever they are called, and an empty table gives an empty result.
    """
    results = [*_COUNT_COLUMNS, "base_failed", "kept", "distance"]
    carried = exclude_shadowed_columns(keep, results)
    assessed = _compute_quality_metrics(docs, rules, carried)
    return assessed.select(*(field("document", name) for name in carried), *results)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows that :func:`assess_quality` keeps, with all their columns."""
    key = row_key(F.struct("lang", "source").cast("string"))
    assessed = assess_quality(
        docs.select(key, "text", "lang", "source"), rules, keep=["row"]
    )
    kept = assessed.filter("kept").select("row")
    return (
        wrap_documents_with_key(docs, key)
        .join(kept, "row", "left_semi")
        .select("document.*")
    )


def _compute_quality_metrics(
    docs: DataFrame, rules: QualityRules, carried: Sequence[str]
) -> DataFrame:
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    vector, noise = (
        F.when(~base_failed, F.array(*map(F.expr, sql))) for sql in zip(*_STATISTICS)
    )
    measured = stage(_measure(docs, carried)).withColumns(
        {"base_failed": base_failed, "vector": vector, "noise": noise}
    )
    estimator = RobustCovariance(len(_STATISTICS))
    yardsticks = stage_with_cleanup(
        docs.sparkSession,
        lambda: _fit_group_baselines(measured, estimator, rules.prior_documents),
    )
    limit = chi_square_quantile(rules.coverage, len(_STATISTICS)) ** 0.5
    return (
        attach(measured, yardsticks, ["group"], "left")
        .withColumn("distance", F.sqrt(F.abs(estimator.squared_distance)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= limit))
    )


def _fit_group_baselines(
    measured: DataFrame, estimator: RobustCovariance, prior: float
) -> DataFrame:
    """The estimate that each group is held against. The whole corpus is fitted as group null."""
    groups = F.explode(F.array("group", F.lit(None))).alias("group")
    points = measured.filter("NOT base_failed").select(groups, "vector", "noise")
    estimates = stage(estimator.reweighted(points, estimator.fit(points)))
    corpus = estimates.filter(F.col("group").isNull()).first()
    # Without any document there is no group either, and any prior will do.
    return estimator.pooled(
        estimates, corpus or Row(centre=[0.0], covariance=[0.0]), prior
    )


def _measure(docs: DataFrame, carried: Sequence[str]) -> DataFrame:
    document = [F.struct(*map(column, carried)).alias("document")] if carried else []
    group = [F.col(name).cast("string").alias(name) for name in ("lang", "source")]
    split = docs.select(
        *document,
        F.struct(*group).alias("group"),
        F.regexp_count(sanitize_text(), F.lit(_SYMBOL_PATTERN)).alias("symbols"),
        F.regexp_extract_all(sanitize_text(), F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(
            F.split(sanitize_text(), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ).alias("lines"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.col("symbols"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
    }
    longs = alias_columns({name: count.cast("long") for name, count in counts.items()})
    return split.select("*", *longs).drop("symbols", "words", "lines")


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs more than once."""
    n_windows = F.size(words) - 2
    starts = F.sequence(F.lit(0), n_windows - 1)

    def count(fingerprints: Column) -> Column:
        # Fingerprints make sorting cheap and prove most texts free of repeats; the words decide.
        members = [
            F.slice(words, shift + 1, n_windows).alias(f"word{shift}")
            for shift in range(3)
        ]
        windows = F.arrays_zip(
            fingerprints.alias("fingerprint"), *members, starts.alias("start")
        )
        has_repeats = F.size(F.array_distinct(fingerprints)) < n_windows
        return F.when(
            has_repeats, let(F.sort_array(windows), _count_words_in_duplicate_windows)
        ).otherwise(0)

    fingerprints = F.transform(
        starts, lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2])
    )
    return F.when(n_windows > 1, let(fingerprints, count)).otherwise(0)


def _count_words_in_duplicate_windows(windows: Column) -> Column:
    """How many words are covered by those of the sorted windows that equal a neighbour."""

    def equal(window: Column, other: Column) -> Column:
        same = window["fingerprint"] == other["fingerprint"]
        for shift in range(3):
            same &= window[f"word{shift}"] == other[f"word{shift}"]
        return same

    def has_twin(window: Column, i: Column) -> Column:
        return equal(window, F.get(windows, i - 1)) | equal(
            window, F.get(windows, i + 1)
        )

    starts = F.filter(windows, has_twin)["start"]
    covered = F.flatten(
        F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
    )
    return F.size(F.array_distinct(covered))
