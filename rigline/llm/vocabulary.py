"""Load a byte-level BPE tokenizer from the JSON format of the ``tokenizers`` library."""

import json
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from tokenizers import Tokenizer

from rigline.llm.backtracking import BacktrackingEncoder
from rigline.llm.word_splitter import (
    SYMBOL_TO_BYTE,
    WordSplitter,
    spelled_bytes,
    get_stage_steps,
)

# The encoder represents each byte as a character; this offset marks the last byte of a word.
WORD_END = 0x100

# Supported normalizer and pre-tokenizer steps, with their required settings.
_SUPPORTED_STEPS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Split", "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False},
]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's splitting, encoding and decoding rules.

    ``spellings`` is the decoding table: the bytes of all tokens in one buffer, indexed by token id.
    """

    special_tokens: dict[str, int]
    split: WordSplitter
    marks_word_ends: bool
    encoder: BacktrackingEncoder
    spellings: pa.BinaryArray
    separator: bytes

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a tokenizer file on the driver, ignoring its truncation and padding settings."""
        text = Path(path).read_text(encoding="utf-8")
        spec = json.loads(text)
        _require_supported(spec)
        model = spec["model"]
        splitter = WordSplitter(spec, Tokenizer.from_str(text))
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix")
        symbol_ids = {
            chr(byte): vocab[symbol] for symbol, byte in SYMBOL_TO_BYTE.items()
        }
        if suffix:
            symbol_ids |= {
                chr(WORD_END + byte): vocab[s + suffix]
                for s, byte in SYMBOL_TO_BYTE.items()
            }
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        encoder = BacktrackingEncoder(
            symbol_ids, [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
        )

        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        # Without a decoder, tokens decode to their raw vocabulary strings, separated by spaces.
        to_bytes, separator = (
            (spelled_bytes, b"") if spec["decoder"] else (str.encode, b" ")
        )
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in vocab.items()
            if token not in special_tokens
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        decode_table = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)],
            pa.binary(),
        )
        return cls(
            special_tokens, splitter, bool(suffix), encoder, decode_table, separator
        )


def _require_supported(spec: dict) -> None:
    model, decoder = spec["model"], spec["decoder"]
    steps = get_stage_steps(spec["normalizer"]) + get_stage_steps(spec["pre_tokenizer"])
    unsupported_steps = [
        s["type"]
        for s in steps
        if not any(k.items() <= s.items() for k in _SUPPORTED_STEPS)
    ]
    options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported_features = {
        "a model other than BPE": model["type"] != "BPE",
        "no byte-level pre-tokenizer": not steps or steps[-1]["type"] != "ByteLevel",
        "a decoder other than ByteLevel": decoder and decoder["type"] != "ByteLevel",
        f"these settings of {unsupported_steps}": unsupported_steps,
        **{option: model.get(option) for option in options},
        **{flag: any(token[flag] for token in spec["added_tokens"]) for flag in flags},
    }
    if violations := [
        feature for feature, is_present in unsupported_features.items() if is_present
    ]:
        raise ValueError(f"Tokenizers with {', '.join(violations)} are not supported.")
