import pickle
import random
from collections import Counter
from functools import cache
from itertools import batched, chain, pairwise, product

import numpy as np
import pytest

from rigline.llm.arrays import sizes_to_offsets
from rigline.llm.counters import MAX_COUNTERS, aggregate_counters_by_name
from rigline.llm.language_id import fit_language_model, identify_languages
from rigline.llm.viterbi import decode_best_paths
from tests.llm.corpus import EDGE_CASE_ROWS, make_document_rows, random_text, table

# Alphabets of three synthetic languages. Two share a script and half of their letters.
ALPHABETS = {"aa": "abcdefghijkl", "bb": "ghijklmnopqr", "cc": "абвгдежзиклм"}


def random_language_text(lang, n_words, seed=0):
    return random_text(f"{lang} {seed}", n_words, ALPHABETS[lang])


@pytest.fixture(scope="module")
def model(spark):
    sizes = {"aa": 400, "bb": 300, "cc": 100}
    rows = [
        (n, random_language_text(lang, size, n), lang, None)
        for lang, size in sizes.items()
        for n in range(1, 30)
    ]
    rows += [(0, "αβγ", None, None), (0, None, "aa", None), (0, "123", "digits", None)]
    return fit_language_model(table(spark, rows))


def labels(spark, model, texts):
    predictions = identify_languages(
        table(spark, make_document_rows(texts)), model
    ).collect()
    return [
        (row["lang_pred"], row["score"], row["spans"]) for row in sorted(predictions)
    ]


def test_predicts_language_of_unseen_texts(spark, model):
    assert model.languages == ["aa", "bb", "cc"]
    texts = [random_language_text(lang, 8).upper() for lang in ALPHABETS]
    assert labels(spark, model, texts) == [
        (lang, 1.0, [(0, 8, lang)]) for lang in ALPHABETS
    ]


def test_foreign_sentence_starts_span_but_isolated_same_script_word_does_not(
    spark, model
):
    mixed_text = (
        f"{random_language_text('aa', 9)} abc {random_language_text('cc', 1)} mno "
    )
    mixed_text += (
        f"{random_language_text('bb', 38)} pqr def {random_language_text('aa', 9)}"
    )
    noisy_text = (
        f"{random_language_text('aa', 10)} gor {random_language_text('aa', 10)}"
    )
    (main_lang, score, spans), (_, _, noisy_spans) = labels(
        spark, model, [mixed_text, noisy_text]
    )
    assert spans == [(0, 10, "aa"), (10, 11, "cc"), (11, 51, "bb"), (51, 61, "aa")]
    assert main_lang == "bb" and 0.55 < score < 0.75
    assert noisy_spans == [(0, 21, "aa")]


def test_texts_without_letters_or_in_an_unknown_script(spark, model):
    assert labels(spark, model, [None, "", "12 + 3 😀"]) == [("und", 0.0, [])] * 3
    assert labels(spark, model, ["αβγ"]) == [("aa", 0.0, [])]


def test_edge_case_rows_and_empty_tables(spark, model):
    predictions = identify_languages(table(spark, EDGE_CASE_ROWS), model).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert [
        row["spans"][-1]["end"] for row in predictions if row["doc_id"] == 9006
    ] == [60_000]
    untrained_model = fit_language_model(table(spark, []))
    assert labels(spark, untrained_model, ["abc"]) == [("und", 0.0, [])]
    assert labels(spark, model, []) == []


def test_model_scales_to_1000_languages(spark):
    def make_sentence(lang, seed):
        return " ".join(random.Random(seed).choices(random_text(lang, 8).split(), k=30))

    rows = [(n, make_sentence(n, 0), f"l{n}", None) for n in range(1000)]
    unseen_texts = [make_sentence(n, 1) for n in range(1000)]
    model = fit_language_model(table(spark, rows))
    assert [lang for lang, _, _ in labels(spark, model, unseen_texts)] == [
        row[2] for row in rows
    ]
    [monolingual_scores] = fit_language_model(table(spark, rows[:1])).seen_scores
    assert (
        model.seen_scores[model.languages.index("l0")].places.tolist()
        == monolingual_scores.places.tolist()
    )
    assert len(pickle.dumps(model)) < 2 << 20


def test_counters_flushed_early_aggregate_correctly_across_tasks(spark):
    def count_lengths(texts):
        return np.bincount(
            [100_003 * len(text) for text in texts.to_pylist()], minlength=size
        )

    size = MAX_COUNTERS // 3
    rows = [("hot" if n % 3 == 0 else f"l{n % 7}", "x" * (n % 40)) for n in range(300)]
    counters = aggregate_counters_by_name(
        spark.createDataFrame(rows, ["name", "text"]).coalesce(2), count_lengths
    )
    actual = {
        (name, bucket): n
        for name, counts in counters.items()
        for bucket, n in zip(*counts)
    }
    assert actual == Counter((name, 100_003 * len(text)) for name, text in rows)


def test_tie_break_prefers_language_with_more_training_text(spark):
    rows = make_document_rows(["same words"], "aa") + make_document_rows(
        ["same words"] * 2, "zz"
    )
    assert (
        labels(spark, fit_language_model(table(spark, rows)), ["words"])[0][0] == "zz"
    )


def test_predictions_match_brute_force_reference(spark):
    def extract_ngrams(word):
        """Return n-grams ending at each letter and at the word's end, truncated at its start."""
        ends = range(1, len(word) + 2)
        return [
            (n, f"{word} "[max(end - n, 0) : end]) for end in ends for n in (1, 2, 3, 4)
        ]

    alphabets = {"aa": "aaabbc", "bb": "abbccc", "cc": "абв"}
    texts = {
        lang: random_text(lang, 3000 - n, alphabet)
        for n, (lang, alphabet) in enumerate(alphabets.items())
    }
    counts = {
        lang: Counter(chain(*map(extract_ngrams, text.split())))
        for lang, text in texts.items()
    }

    @cache
    def score_word(word, lang):
        if word.isascii() != alphabets[lang].isascii():
            return -np.inf
        freqs = np.array(
            [
                [counter[g] / counter.total() for g in extract_ngrams(word)]
                for counter in counts.values()
            ]
        )
        return (
            np.log(
                0.99 * freqs[[*counts].index(lang)] / freqs.mean(axis=0) + 0.01
            ).sum()
            / 4
        )

    def reference_prediction(words):
        def score_path(path):
            return sum(map(score_word, words, path)) - 0.5 * sum(
                a != b for a, b in pairwise(path)
            )

        letter_counts = Counter()
        for word, lang in zip(
            words, max(product(texts, repeat=len(words)), key=score_path)
        ):
            letter_counts[lang] += len(word)
        main_lang = max(model.languages, key=letter_counts.__getitem__)
        return main_lang, pytest.approx(
            letter_counts[main_lang] / letter_counts.total()
        )

    sampled_alphabets = random.Random(0).choices([*alphabets.values()], k=200)
    sentences = [
        *batched(
            (
                random_text(n, 1, alphabet)
                for n, alphabet in enumerate(sampled_alphabets)
            ),
            5,
        )
    ]
    rows = [(0, text, lang, None) for lang, text in texts.items()]
    model = fit_language_model(table(spark, rows), buckets=1 << 22)
    predictions = identify_languages(
        table(spark, make_document_rows(map(" ".join, sentences))), model, 0.5
    ).collect()
    assert [row[1:3] for row in sorted(predictions)] == [
        *map(reference_prediction, sentences)
    ]


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    offsets = sizes_to_offsets(rng.integers(0, 7, size=40))
    scores = rng.normal(size=(3, offsets[-1]))
    scores[0, ::3] = -np.inf
    paths = decode_best_paths(scores, offsets, 0.8)
    for start, end in pairwise(offsets):
        path_scores = {
            path: scores[list(path), range(start, end)].sum()
            - 0.8 * sum(np.diff(path) != 0)
            for path in product(range(3), repeat=end - start)
        }
        assert tuple(paths[start:end]) == max(path_scores, key=path_scores.get)
