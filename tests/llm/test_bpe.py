import json
import os
import random
import struct
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rigline.llm.backtracking import BacktrackingEncoder
from rigline.llm.bpe import decode_tokens, encode_texts
from rigline.llm.queries import TOKENIZER_FILE, round_trip_tokens
from rigline.llm.vocabulary import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    bag,
    needs_tokenizers,
    make_document_rows,
    table,
)

pytestmark = needs_tokenizers

FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85\xa0  　​́ͅ'!<>|/.-7٣Ⅷ½ßİΣǅ中あ😀",
    *(
        "  ",
        "the",
        "The",
        "'s",
        "'LL",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


def tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_fuzz_texts():
    """Generate synthetic fuzz inputs to exercise every normalisation and pre-tokenization rule."""
    rng = random.Random(1)
    code_points = [*range(0xD800), *range(0xE000, 0x20000)]
    for _ in range(2000):
        random_chars = [
            chr(code_point)
            for code_point in rng.sample(code_points, rng.choice([0, 1, 8]))
        ]
        yield "".join(
            rng.choices(FRAGMENTS + random_chars, k=rng.choice([1, 3, 6, 30]))
        )


def reference_bpe_merge(text, merges):
    tokens = list(text)
    while candidates := [
        (merges.index(p), i) for i, p in enumerate(pairwise(tokens)) if p in merges
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@settings(max_examples=300, deadline=None, database=None)
@given(st.randoms(use_true_random=False), st.text("abc", min_size=1, max_size=40))
def test_backtracking_matches_reference_bpe_for_random_vocabularies(rng, text):
    tokens, merges = ["a", "b", "c"], []
    for _ in range(25):
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) < 9:
            tokens.append("".join(pair))
            merges.append(pair)
    merge_ids = [
        tuple(map(tokens.index, (left, right, left + right))) for left, right in merges
    ]
    encode = BacktrackingEncoder({"a": 0, "b": 1, "c": 2}, merge_ids).encode
    assert [tokens[token_id] for token_id in encode(text)] == reference_bpe_merge(
        text, merges
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encode_and_decode_match_tokenizers_library(spark, name):
    reference = Tokenizer.from_file(tokenizer_path(name))
    vocabulary = Vocabulary.load(tokenizer_path(name))
    rows = make_document_rows(make_fuzz_texts()) + EDGE_CASE_ROWS
    encoded = encode_texts(table(spark, rows), vocabulary, keep=["text", "token_ids"])
    actual = decode_tokens(encoded, vocabulary, keep=encoded.columns).collect()
    assert len(actual) == len(rows)
    for text, n_tokens, ids, decoded in actual:
        assert ids == reference.encode(text or "", add_special_tokens=False).ids
        assert n_tokens == len(ids)
        assert decoded == reference.decode(ids, skip_special_tokens=False)


def test_round_trip_digests_match_packed_ids_and_decoded_text(spark):
    reference = Tokenizer.from_file(tokenizer_path())
    expected = []
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, False).encode(),
        )
        digests = (sha256(payload).hexdigest() for payload in payloads)
        expected.append((doc_id, len(ids), *digests, payloads[0]))
    assert bag(round_trip_tokens(table(spark, EDGE_CASE_ROWS)).collect()) == bag(
        expected
    )
    assert round_trip_tokens(table(spark, EDGE_CASE_ROWS[:1])).first()["n_tokens"] == 0
    assert round_trip_tokens(table(spark, [])).collect() == []


def test_decode_skips_unknown_ids_and_replaces_truncated_utf8(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    truncated_emoji_ids = Tokenizer.from_file(path).encode("😀").ids[:1]
    rows = [(0, None), (1, [64, None, -3, 10**6, 65]), (2, truncated_emoji_ids)]
    encoded = spark.createDataFrame(rows, "doc_id BIGINT, token_ids ARRAY<INT>")
    assert dict(decode_tokens(encoded, Vocabulary.load(path)).collect()) == {
        0: "",
        1: "ab",
        2: "�",
    }


def test_load_rejects_unsupported_tokenizer_config(tmp_path):
    spec = json.loads(Path(tokenizer_path()).read_text(encoding="utf-8"))
    spec["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="dropout"):
        Vocabulary.load(tmp_path / "dropout.json")
