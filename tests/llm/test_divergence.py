import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from rigline.llm import term_counts
from rigline.llm.divergence import smoothed_probabilities, compute_source_divergence
from tests.llm.corpus import EDGE_CASE_ROWS, bag, make_document_rows, random_text, table


def extract_terms(text):
    return re.findall(
        r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_divergence(rows, min_documents=3, top_terms=200):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        counts[lang or ""][source or ""].update(extract_terms(text))
        doc_freqs[lang or ""].update(set(extract_terms(text)))
    for lang, source_counts in counts.items():
        vocab = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        yield from (
            (lang, *row)
            for row in reference_language_divergence(source_counts, vocab, top_terms)
        )


def reference_language_divergence(source_counts, vocab, top_terms):
    def laplace_smooth(counts):
        total = sum(counts[term] + 1 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocab}

    def chi_square(p, q):
        return (p - q) ** 2 // q

    p = {source: laplace_smooth(counts) for source, counts in source_counts.items()}
    q = laplace_smooth(sum(source_counts.values(), Counter()))
    for source, probs in p.items():
        pairs = {
            other: sum(chi_square(probs[t], p[other][t]) for t in vocab)
            for other in p
            if other != source
        }
        terms = {
            t: chi_square(probs[t], q[t])
            for t in vocab
            if source_counts[source][t] and probs[t] > q[t]
        }
        for part, scores, limit in [("pair", pairs, None), ("term", terms, top_terms)]:
            ranked = sorted(
                scores.items(), key=lambda item: (-item[1], item[0].encode())
            )
            yield from (
                (source, part, *item, rank)
                for rank, item in enumerate(ranked[:limit], 1)
            )


def make_mixed_corpus():
    rng = random.Random(1)
    sources = ["web"] * 4 + ["books", "", None, "￮", "😀"]
    texts = (random_text(n, rng.randint(0, 80), "aAbÉé😀￮-1") for n in range(400))
    rows = [
        (n, text, rng.choice("xyy"), rng.choice(sources))
        for n, text in enumerate(texts)
    ]
    rows += [
        (1, "123 ...", "x", "no terms"),
        (2, "once", "rare", "a"),
        (3, None, "rare", "b"),
    ]
    return rows + EDGE_CASE_ROWS + make_document_rows(["lone source"] * 3, "alone")


@pytest.mark.parametrize(
    ("shards", "least", "top"), [(None, 3, 200), (1, 1, 5), (50, 9, 0)]
)
def test_divergence_matches_integer_reference(spark, shards, least, top):
    rows = make_mixed_corpus()
    actual = compute_source_divergence(table(spark, rows), least, top, shards).collect()
    assert bag(actual) == bag(reference_divergence(rows, least, top))


def test_many_sources_and_distinct_counts_in_single_shard(spark):
    words = [first + second for first in "abcdefghi" for second in "abcdefghi"]
    rng = random.Random(2)
    repeated_words = [word for n, word in enumerate(words) for _ in range(n)]
    rows = [
        (n, " ".join(rng.choices(words, k=n % 9)), "en", f"host {n}")
        for n in range(270)
    ]
    rows.append((270, " ".join(repeated_words), "en", "graded"))
    assert bag(
        compute_source_divergence(table(spark, rows), shards=1).collect()
    ) == bag(reference_divergence(rows))


def test_injected_term_and_outlier_source_rank_first(spark):
    rows = make_document_rows(
        [random_text(n, 50, "ab") for n in range(40)], source="usual"
    )
    rows += make_document_rows(
        [random_text(-n, 50, "ab") + " Casino!" for n in range(40)], source="spam"
    )
    rows += make_document_rows(
        [random_text(n, 50, "yz") for n in range(40)], source="foreign"
    )
    top_ranked = (
        compute_source_divergence(table(spark, rows))
        .filter("source = 'spam' AND rank = 1")
        .collect()
    )
    assert {row.part: row.item for row in top_ranked}["pair"] == "foreign"
    top_ranked = compute_source_divergence(table(spark, rows[:80])).filter(
        "source = 'spam' AND rank = 1"
    )
    assert {row.part: row.item for row in top_ranked.collect()} == {
        "pair": "usual",
        "term": "casino",
    }


def test_partial_counts_flushed_early_merge_correctly():
    rows = [(n, random_text(n, 30, "abc"), "en", f"s{n % 3}") for n in range(60)]
    batches = pa.table(
        list(zip(*rows)), ["doc_id", "text", "lang", "source"]
    ).to_batches(4)
    parts = list(
        term_counts.merge_count_tables(
            map(term_counts.count_terms, batches), most_rows=200
        )
    )
    assert len(parts) > 2 and max(map(len, parts)) < 600
    blocks = (
        term_counts.encode_count_blocks(
            part, term_counts.assign_term_shards(part["term"], 5)
        )
        for part in parts
    )
    [counts] = term_counts.merge_count_tables(map(term_counts.from_blocks, blocks))
    actual = {
        (row["source"], row["term"]): row["occurrences"] for row in counts.to_pylist()
    }
    assert actual == Counter(
        (source, term) for _, text, _, source in rows for term in text.split()
    )


def test_smoothed_probabilities_are_exact_for_large_counts():
    counts = [0, 1, 10**10 + 7, 3 * 10**14 - 1]
    total = 3 * 10**14
    n_terms = 10**9 + 3
    expected = [1 + 10**9 * (count + 1) // (total + n_terms) for count in counts]
    assert smoothed_probabilities(np.array(counts), total, n_terms).tolist() == expected


def test_empty_table(spark):
    result_df = compute_source_divergence(table(spark, []))
    assert result_df.collect() == [] and result_df.dtypes[-2:] == [
        ("value", "bigint"),
        ("rank", "int"),
    ]
