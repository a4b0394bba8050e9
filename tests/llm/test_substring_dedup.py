import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rigline.llm import lempel_ziv
from rigline.llm.lempel_ziv import ReferenceIndex, find_duplicate_spans
from rigline.llm.substring_dedup import remove_duplicate_spans
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    bag,
    replace_random_words,
    make_document_rows,
    random_text,
    table,
    split_words,
)


def windows(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def covered_positions(spans):
    return {pos for start, end in spans for pos in range(start, end)}


def reference_substring_dedup(rows, length):
    first_ids = {}
    for doc_id, text, *_ in sorted(
        row[:2] for row in rows if row[0] is not None and row[1]
    ):
        for window in windows(split_words(text), length):
            first_ids.setdefault(window, doc_id)
    for doc_id, text, *_ in rows:
        words = split_words(text)
        doc_windows = enumerate(windows(words, length) if doc_id is not None else [])
        removed = covered_positions(
            (start, start + length)
            for start, window in doc_windows
            if first_ids[window] < doc_id
        )
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        yield doc_id, len(words), len(removed), sorted(removed), deduped_text


def assert_matches_reference(spark, rows, length, **options):
    result = remove_duplicate_spans(table(spark, rows), length, **options).collect()
    actual = [
        (*row[:3], sorted(covered_positions(row["spans"])), row["kept_text"])
        for row in result
    ]
    assert bag(actual) == bag(reference_substring_dedup(rows, length))


@settings(max_examples=400, deadline=None, database=None)
@given(st.text("abc", max_size=40), st.text("ab|", max_size=40), st.integers(2, 6))
def test_duplicate_spans_cover_exactly_the_shared_windows(text, source, length):
    reference = [None if letter == "|" else letter for letter in source]
    reference_windows = set(windows(reference, length))
    shared_spans = [
        (start, start + length)
        for start, window in enumerate(windows(text, length))
        if window in reference_windows
    ]
    assert covered_positions(
        find_duplicate_spans(text, reference, length)
    ) == covered_positions(shared_spans)


def test_finds_duplicate_across_greedy_parse_boundary():
    reference = [*"xab", None, *"abcd"]
    assert ReferenceIndex(reference).boundaries("xabcd") == [0, 3, 5]
    assert find_duplicate_spans("xabcd", reference, 4) == [(1, 5)]


def test_chunked_reference_index_finds_all_windows(monkeypatch):
    monkeypatch.setattr(lempel_ziv, "_WORDS_PER_INDEX", 5)
    assert find_duplicate_spans("-defg-ijkl", "abcdefghijkl", 4) == [(1, 5), (6, 10)]


def test_shared_passages_duplicates_and_edge_case_rows(spark):
    passage = random_text("passage", 80)
    original = random_text("original", 400)
    texts = [
        f"{random_text(n, n)}\n{passage} {random_text(-n - 1, 30)}" for n in range(25)
    ]
    texts += [
        original,
        original.upper(),
        *(replace_random_words(original, n, 4) for n in range(8)),
        original,
    ]
    texts += [
        f"{random_text('own', 60)} {random_text('own', 60)}",
        "na " * 500,
        "na " * 49,
        "na " * 50,
    ]
    texts += [" ".join(passage.split()[:length]) for length in (49, 50)]
    duplicate_id_rows = [
        (3, "short", None, None),
        (9100, random_text("two texts", 90), None, None),
    ]
    assert_matches_reference(
        spark, make_document_rows(texts) + duplicate_id_rows + EDGE_CASE_ROWS, 50
    )


@pytest.mark.parametrize("crowded_above", [1, 6])
def test_small_vocabulary_with_heavy_overlap(spark, crowded_above):
    rng = random.Random(crowded_above)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 60))) for _ in range(80)]
    options = {"anchor_words": 5, "block_words": 3, "crowded_above": crowded_above}
    assert_matches_reference(spark, make_document_rows(texts), 8, **options)


def test_empty_table(spark):
    assert_matches_reference(spark, [], 50)
