"""Normalise and pre-tokenize text into the words within which BPE merges are applied."""

import unicodedata

import regex
from tokenizers import Tokenizer

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
SYMBOL_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}))
}

# Split pattern used by byte-level tokenizers unless the tokenizer file overrides it.
_DEFAULT_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Puts a character next to letters, digits, punctuation and itself to test its class and lowercasing.
_PROBE_TEMPLATE = "a{0}a {0}{0} 1{0}1 !{0}! a{0}"


def spelled_bytes(symbols: str) -> bytes:
    """Decode symbols from the byte-level alphabet to raw bytes."""
    return bytes(map(SYMBOL_TO_BYTE.__getitem__, symbols))


class WordSplitter:
    """Reproduces a tokenizer's normalizer and pre-tokenizer output, several times faster.

    The library tracks character offsets, which are not needed here. Python's lowercasing and regex
    matching produce the same words, except for a few characters affected by differing Unicode
    versions. Each new character is therefore checked against both implementations. Text that
    contains a mismatched character, or is not in NFC, falls back to the tokenizer's own steps.
    """

    def __init__(self, spec: dict, tokenizer: Tokenizer):
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        normalizers = get_stage_steps(spec["normalizer"])
        pre_tokenizers = get_stage_steps(spec["pre_tokenizer"])
        self._lowers = {"type": "Lowercase"} in normalizers
        self._pattern = regex.compile(
            pre_tokenizers[0].get("pattern", {}).get("Regex", _DEFAULT_SPLIT_PATTERN)
        )
        self._tried: set[str] = set()
        self._disputed: set[str] = set()

    def __call__(self, text: str) -> list[str]:
        characters = set(text)
        for char in characters - self._tried:
            probe = _PROBE_TEMPLATE.format(char)
            if unicodedata.category(char) == "Cn" or self._quickly(
                probe
            ) != self._exactly(probe):
                self._disputed.add(char)
            self._tried.add(char)
        use_fast_path = self._disputed.isdisjoint(
            characters
        ) and unicodedata.is_normalized("NFC", text)
        return self._quickly(text) if use_fast_path else self._exactly(text)

    def _quickly(self, text: str) -> list[str]:
        return self._pattern.findall(text.lower() if self._lowers else text)

    def _exactly(self, text: str) -> list[str]:
        normalized = self._normalizer.normalize_str(text) if self._normalizer else text
        words = self._pre_tokenizer.pre_tokenize_str(normalized)
        return [spelled_bytes(word).decode() for word, _ in words]


def get_stage_steps(stage: dict | None) -> list[dict]:
    """Return the list of steps in a normalizer or pre-tokenizer config."""
    return (
        []
        if stage is None
        else stage.get("normalizers", stage.get("pretokenizers", [stage]))
    )
