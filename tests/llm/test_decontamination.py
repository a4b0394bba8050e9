import random
import re
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rigline.llm import decontamination, wu_manber
from rigline.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    find_contamination,
)
from rigline.llm.wu_manber import PatternSet
from tests.llm.corpus import EDGE_CASE_ROWS, bag, make_document_rows, random_text, table
from tests.plans import explain_plan

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def split_normalized_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_contamination(text, items, window=10):
    ids_by_ngram = defaultdict(set)
    for item_id, item_text in items:
        words = split_normalized_words(item_text)
        id_str = "" if item_id is None else str(item_id)
        for start in range(max(len(words) - window + 1, bool(words))):
            ids_by_ngram[tuple(words[start : start + window])].add(id_str)
    words = split_normalized_words(text)
    matched_positions = set()
    ids = set()
    for start in range(len(words)):
        for end in range(start + 1, min(start + window, len(words)) + 1):
            if matched_ids := ids_by_ngram.get(tuple(words[start:end])):
                matched_positions.update(range(start, end))
                ids |= matched_ids
    starts = sorted(
        pos for pos in matched_positions if pos - 1 not in matched_positions
    )
    ends = sorted(
        pos + 1 for pos in matched_positions if pos + 1 not in matched_positions
    )
    return len(words), len(matched_positions), list(zip(starts, ends)), sorted(ids)


def plain(df):
    return bag(
        (*row[:3], [*map(tuple, row.spans)], row.item_ids) for row in df.collect()
    )


def occurrences(patterns, symbols, text, length):
    starts, pattern_ids = patterns.search(np.array(text, np.int32))
    start_by_id = {
        pattern_id: start for start, pattern_id in enumerate(patterns.numbers)
    }
    matches = (
        symbols[start_by_id[pattern_id] :][:length] for pattern_id in pattern_ids
    )
    return sorted(zip(starts.tolist(), matches))


def assert_finds_all_occurrences(symbols, text, length):
    starts = np.arange(len(symbols) - length + 1)
    patterns = PatternSet(np.array(symbols, np.int32), starts, length)
    ngrams = [symbols[start : start + length] for start in starts]
    windows = ((start, text[start : start + length]) for start in range(len(text)))
    assert occurrences(patterns, symbols, text, length) == [
        w for w in windows if w[1] in ngrams
    ]


@settings(deadline=None, max_examples=150)
@given(
    st.integers(1, 12),
    st.integers(1, 6),
    st.integers(0, 700),
    st.randoms(use_true_random=True),
)
def test_search_matches_brute_force(length, alphabet_size, size, rng):
    symbols = rng.choices(range(alphabet_size), k=length + 25)
    text = rng.choices(range(alphabet_size + 1), k=size)
    text[size // 2 : size // 2] = symbols[rng.randrange(20) :]
    assert_finds_all_occurrences(symbols, text, length)


def test_hash_collisions_do_not_affect_matches(monkeypatch):
    monkeypatch.setattr(wu_manber, "combined", lambda first, second: first)
    rng = random.Random(0)
    assert_finds_all_occurrences(
        rng.choices(range(3), k=40), rng.choices(range(3), k=500), 4
    )


def test_shifts_skip_most_positions_in_unrelated_text(monkeypatch):
    rng, lookups = np.random.default_rng(0), []
    patterns = PatternSet(rng.integers(0, 5000, 8000), np.arange(7991), 10)
    original_slots = patterns._slots
    monkeypatch.setattr(
        patterns,
        "_slots",
        lambda *args: lookups.append(len(args[1])) or original_slots(*args),
    )
    assert len(patterns.possible_ends(rng.integers(0, 5000, 100_000))) < 5000
    assert sum(lookups) < 20_000


@pytest.mark.parametrize("block_bytes", [10**6, 2500])
def test_contamination_matches_reference_for_single_and_multiple_blocks(
    spark, block_bytes
):
    rng = random.Random(2)
    items = [(n, random_text(f"item {n}", rng.randint(2, 40))) for n in range(40)]
    items += [
        (100, items[9][1]),
        items[5],
        (None, items[6][1]),
        (41, None),
        (42, "?!"),
        (43, "中文"),
    ]
    items += [
        (5, "ünï😀"),
        (44, "Ünï😀, é"),
        (45, random_text("long", 300)),
        (46, "la " * 12),
    ]

    def sample_excerpt():
        words = rng.choice(items[:40])[1].split()
        return (
            rng.choice(" _\n")
            .join(words[rng.randrange(3) :][: rng.randint(9, 30)])
            .upper()
        )

    texts = [
        f"{sample_excerpt()} {random_text(n, n % 3)} {sample_excerpt()}, {sample_excerpt()}"
        for n in range(150)
    ]
    rows = (
        make_document_rows([*texts, "la " * 5, "la " * 5, "la " * 3000])
        + EDGE_CASE_ROWS
    )
    result_df = find_contamination(
        table(spark, rows), table(spark, items, ITEMS_SCHEMA), 10, block_bytes
    )
    assert plain(result_df) == bag(
        (doc_id, *reference_contamination(text, items)) for doc_id, text, *_ in rows
    )
    assert ("Exchange" in explain_plan(result_df)) == (block_bytes < 10**6)


def find_matching_slices(texts, items):
    index = BenchmarkIndex(pa.table(list(zip(*items)), ["item_id", "text"]), 10)
    return index.find(pa.record_batch({"row": range(len(texts)), "text": texts}))


@pytest.mark.parametrize("at_once", [1, 25])
def test_sliced_output_preserves_all_item_ids(monkeypatch, at_once):
    monkeypatch.setattr(decontamination, "_ITEMS_AT_ONCE", at_once)
    words = random_text(1, 60).split()
    rng = random.Random(at_once)
    passages = [
        " ".join(words[rng.randrange(60) :][: rng.randrange(30)]) for _ in range(90)
    ]
    texts = passages[:50]
    items = [(str(n % 30), text) for n, text in enumerate(passages[50:])]
    slices = [
        pa.table(columns, list("abcd"))
        for columns in find_matching_slices(texts, items)
    ]
    actual = [
        (row, n_words, [(span["start"], span["end"]) for span in spans], ids)
        for row, n_words, spans, ids in map(
            dict.values, pa.concat_tables(slices).to_pylist()
        )
    ]
    expected = enumerate(reference_contamination(text, items) for text in texts)
    assert len(slices) > 3
    assert actual == [
        (row, n_words, spans, ids) for row, (n_words, _, spans, ids) in expected
    ]


def test_peak_memory_is_bounded_for_highly_duplicated_passage():
    passage = random_text(1, 40)
    items = [(str(n), f"{passage} question{n}") for n in range(2000)]
    tracemalloc.start()
    try:
        n_matches = sum(
            len(ids.flatten())
            for *_, ids in find_matching_slices([passage] * 5000, items)
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_matches == 2000 * 5000 and peak < 64 << 20


def test_drop_contaminated_preserves_clean_rows(spark):
    item_text = random_text("twice", 70)
    rows = (
        make_document_rows([" ".join(item_text.split()[:9]), f"Answer: {item_text}"])
        + EDGE_CASE_ROWS
    )
    docs = table(spark, rows)
    clean_df = drop_contaminated(docs, table(spark, [(1, item_text)], ITEMS_SCHEMA))
    assert clean_df.columns == docs.columns
    expected = [row for row in rows if item_text not in (row[1] or "")]
    assert bag(row[:4] for row in clean_df.collect()) == bag(expected)


def test_empty_tables(spark):
    no_items_df = find_contamination(
        table(spark, make_document_rows(["a b"])), table(spark, [], ITEMS_SCHEMA)
    )
    assert plain(no_items_df) == [(0, 2, 0, [], [])]
    assert (
        find_contamination(
            table(spark, []), table(spark, [(1, "a")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
