"""Small test corpora. All texts are synthetic."""

import os
import random
import re

import pytest

needs_tokenizers = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="set TOKENIZER_DIR"
)

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"

# Names that the operators use for their output and intermediate columns.
CLASHING_NAMES = (
    """row document value kept kept_0 size count n name label group vector score spans
    shard target taken items variant digest tree host cohort n_words token_ids licence
    a.b""".split()
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed, n_words, letters="abcdefghijklmnopqrstuvwxyz"):
    """Generate ``n_words`` random words of three to seven letters."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 7))) for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = random_text(f"{seed} {index}", 1)
    return " ".join(words)


EDGE_CASE_ROWS = [
    (9001, None, None, None),
    (9002, "", "en", "web"),
    (9003, " \t\r\n\v\f ", "en", None),
    (9004, " ", None, "web"),
    (9005, "Ünï😀 \x00 é ΑΣ 中文\x1f", "en", ""),
    (9006, random_text("long", 60_000), "en", "web"),
    (9007, "x" * 300_000, "en", "web"),
    (9008, random_text("twice", 70), "en", "web"),
    (9008, random_text("twice", 70), "en", "web"),
    (9009, random_text("one id", 70), "en", "web"),
    (9009, random_text("two texts", 90), "en", "web"),
    (None, random_text("twice", 70), "en", "web"),
    (None, random_text("no id", 70), "en", "web"),
    (-(2**63), random_text("least id", 60), "en", "web"),
    (2**63 - 1, random_text("least id", 60), "en", "web"),
]


def make_document_rows(texts, lang="en", source="web", first_id=0):
    return [(doc_id, text, lang, source) for doc_id, text in enumerate(texts, first_id)]


def table(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a two-partition DataFrame with extra columns to catch name collisions in operators."""
    extra_columns = [f"'extra' AS `{name}`" for name in CLASHING_NAMES]
    return (
        spark.createDataFrame(rows, schema).coalesce(2).selectExpr("*", *extra_columns)
    )


def bag(rows):
    """Return rows as sorted tuples for null-safe comparison that preserves duplicates."""
    return sorted(map(tuple, rows), key=repr)
