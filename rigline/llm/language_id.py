"""Language identification that labels the spans of mixed-language text.

A word's candidate languages are those that used its script in the training data. Each candidate is
scored on the word's character n-grams. Viterbi decoding then finds the highest-scoring label
sequence, with a penalty per language switch so that a foreign sentence starts a new span but an
isolated word does not. Training uses all labelled texts; neither it nor inference shuffles text.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigline.llm.arrays import sizes_to_offsets, sizes_to_segment_ids, run_offsets
from rigline.llm.batches import Columns, to_list_array, map_values
from rigline.llm.columns import sanitize_text
from rigline.llm.counters import SparseVector, aggregate_counters_by_name
from rigline.llm.spelling import (
    NGRAM_LENGTH,
    N_SCRIPTS,
    SpellingFeatures,
    extract_spelling_features,
)
from rigline.llm.viterbi import decode_best_paths
from rigline.llm.words import Words

UNDETERMINED = "und"

# A language is a candidate for a script if its usage share exceeds this fraction of the highest.
_MIN_SCRIPT_SHARE = 0.05
# Interpolation weight of the mean over all languages in each language's n-gram distribution.
_SMOOTHING = 0.01
# Scoring batch size, measured as bytes of text times the number of languages.
_SCORING_BATCH_BYTES = 1 << 25

_PREDICTION_SCHEMA = "lang_pred STRING, score DOUBLE, spans ARRAY<STRUCT<start: INT, end: INT, lang: STRING>>"
_SPAN_FIELDS = {"start": pa.int64(), "end": pa.int64(), "lang": pa.string()}


@dataclass(frozen=True)
class LanguageModel:
    """Scores for each language's observed n-gram buckets, ordered by descending training size.

    All languages fall back to the same ``unseen_scores`` for their unobserved buckets.
    """

    languages: list[str]
    seen_scores: list[SparseVector]
    unseen_scores: np.ndarray
    uses_script: np.ndarray

    def gram_scores(self, language_index: int) -> np.ndarray:
        """Return one language's scores for all n-gram buckets as a dense array."""
        scores = self.unseen_scores.copy()
        seen = self.seen_scores[language_index]
        scores[seen.places] = seen.values
        return scores


def fit_language_model(docs: DataFrame, buckets: int = 1 << 16) -> LanguageModel:
    """Fit a model from the script and hashed n-gram counts of every ``text`` that has a ``lang``.

    Duplicate rows are counted each time. Languages whose texts contain no letters are skipped, and
    empty input yields an empty model. Each language gets all ``buckets`` hash buckets, regardless
    of the number of languages. The model uses eight bytes per observed bucket per language, so at
    most half a megabyte per language by default, regardless of corpus size.
    """
    label_col = F.col("lang").cast("string").alias("name")
    labelled_docs = docs.select(label_col, sanitize_text().alias("text")).dropna()
    counts_by_language = aggregate_counters_by_name(
        labelled_docs, partial(_count_scripts_and_ngrams, buckets=buckets)
    )
    script_counts = {}
    ngram_freqs = {}
    for language, (indices, counts) in counts_by_language.items():
        if n_scripts := indices.searchsorted(N_SCRIPTS):
            script_counts[language] = np.bincount(
                indices[:n_scripts], counts[:n_scripts], N_SCRIPTS
            )
            ngram_freqs[language] = SparseVector(
                indices[n_scripts:] - N_SCRIPTS,
                counts[n_scripts:] / counts[n_scripts:].sum(),
            )
    languages = sorted(
        script_counts, key=lambda language: (-script_counts[language].sum(), language)
    )
    letter_counts = np.reshape(
        [script_counts[language] for language in languages], (-1, N_SCRIPTS)
    )
    script_shares = letter_counts / letter_counts.sum(axis=1, keepdims=True)
    uses_script = script_shares > _MIN_SCRIPT_SHARE * script_shares.max(
        axis=0, initial=0
    )
    scores = _compute_log_ratios(
        [ngram_freqs[language] for language in languages], buckets
    )
    return LanguageModel(languages, *scores, uses_script)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 10.0,
    keep_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``keep_cols``, the dominant language ``lang_pred``, its ``score``, and ``spans``.

    ``score`` is the fraction of letters in the dominant language. Spans are half-open ranges of word
    indices with their ``lang``. Ties go to the language with more training text. Text in an unknown
    script gets the language with the most training text and score 0. Text that is null or has no
    letters gets ``und`` and score 0, as does all text if the model is empty. Texts are never
    truncated, and duplicate rows get the same result. Other columns are ignored regardless of name,
    and empty input yields an empty result.
    """
    predict = partial(_predict_in_chunks, model=model, penalty=switch_penalty)
    return map_values(docs, sanitize_text(), predict, _PREDICTION_SCHEMA, keep_cols)


def _count_scripts_and_ngrams(texts: pa.Array, buckets: int) -> np.ndarray:
    """Return letter counts per script concatenated with n-gram counts per bucket."""
    words = Words.of(texts)
    if not len(words.codes):
        return np.zeros(N_SCRIPTS + buckets, np.int64)
    spellings = extract_spelling_features(words.vocabulary, buckets)
    word_counts = np.bincount(words.codes)
    weights = np.repeat(
        word_counts, np.diff(spellings.offsets)
    ) * spellings.is_counted.astype(float)
    ngram_counts = sum(
        np.bincount(ngram, weights, buckets) for ngram in spellings.grams
    )
    script_counts = np.bincount(
        spellings.script, word_counts * spellings.letters, N_SCRIPTS
    )
    return np.concatenate([script_counts, ngram_counts]).astype(np.int64)


def _compute_log_ratios(
    ngram_freqs: list[SparseVector], buckets: int
) -> tuple[list[SparseVector], np.ndarray]:
    """Return each language's log ratios to the mean frequencies, and scores for unseen buckets."""

    def score(ratios: np.ndarray) -> np.ndarray:
        # The n-grams of a character overlap, so together they count as one observation.
        return (np.log((1 - _SMOOTHING) * ratios + _SMOOTHING) / NGRAM_LENGTH).astype(
            np.float32
        )

    mean_freqs = np.zeros(buckets)
    for indices, values in ngram_freqs:
        mean_freqs[indices] += values / len(ngram_freqs)
    seen_scores = [
        SparseVector(indices, score(values / mean_freqs[indices]))
        for indices, values in ngram_freqs
    ]
    return seen_scores, score(np.where(mean_freqs > 0, 0.0, 1.0))


def _predict_in_chunks(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> Columns:
    """Predict in chunks that shrink as languages are added, since words are scored per language."""
    scaled_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1] * len(
        model.languages
    )
    chunk_bounds = pairwise(run_offsets(scaled_offsets // _SCORING_BATCH_BYTES))
    predictions = (
        _predict_languages(texts[start:end], model, penalty)
        for start, end in chunk_bounds
    )
    return [pa.concat_arrays(column) for column in zip(*predictions)]


def _predict_languages(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> Columns:
    words = Words.of(texts)
    if not model.languages or not len(words.codes):
        empty_spans = pa.scalar([], pa.list_(pa.struct(_SPAN_FIELDS)))
        return [
            pa.repeat(value, len(texts)) for value in (UNDETERMINED, 0.0, empty_spans)
        ]
    spellings = extract_spelling_features(words.vocabulary, len(model.unseen_scores))
    doc_indices = sizes_to_segment_ids(words.sizes)
    letter_counts = spellings.letters[words.codes]
    is_candidate = model.uses_script[:, spellings.script] & (spellings.letters > 0)

    scored_words = np.flatnonzero(is_candidate.any(axis=0)[words.codes])
    candidates = np.flatnonzero(is_candidate.any(axis=1))
    scores = np.empty((len(candidates), len(scored_words)), np.float32)
    for row, language in zip(scores, candidates):
        word_scores = _score_words(spellings, model.gram_scores(language))
        row[:] = np.where(is_candidate[language], word_scores, -np.inf)[
            words.codes[scored_words]
        ]
    path = candidates[
        decode_best_paths(scores, np.searchsorted(scored_words, words.offsets), penalty)
    ]

    labels = pa.array([*model.languages, UNDETERMINED])
    shape = (len(texts), len(model.languages))
    doc_language_keys = np.ravel_multi_index((doc_indices[scored_words], path), shape)
    votes = np.bincount(
        doc_language_keys, letter_counts[scored_words], shape[0] * shape[1]
    ).reshape(shape)
    total_letters = np.bincount(doc_indices, letter_counts, len(texts))
    dominant_languages = labels.take(
        np.where(total_letters > 0, votes.argmax(axis=1), len(model.languages))
    )

    run_bounds = run_offsets(doc_language_keys)
    first = scored_words[run_bounds[:-1]]
    last = scored_words[run_bounds[1:] - 1]
    span_bounds = [
        first - words.offsets[doc_indices[first]],
        last + 1 - words.offsets[doc_indices[first]],
    ]
    span_languages = labels.take(path[run_bounds[:-1]])
    spans = pa.StructArray.from_arrays(
        [*span_bounds, span_languages], list(_SPAN_FIELDS)
    )
    span_offsets = sizes_to_offsets(
        np.bincount(doc_indices[first], minlength=len(texts))
    )
    letter_shares = pa.array(votes.max(axis=1) / np.maximum(total_letters, 1))
    return [dominant_languages, letter_shares, to_list_array(span_offsets, spans)]


def _score_words(spellings: SpellingFeatures, ngram_scores: np.ndarray) -> np.ndarray:
    char_scores = (
        sum(ngram_scores[ngram] for ngram in spellings.grams) * spellings.is_counted
    )
    return np.add.reduceat(char_scores, spellings.offsets[:-1])
