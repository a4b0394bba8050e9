"""Spelling features for words: Unicode script, letter count and character n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rigline.llm.arrays import sizes_to_offsets
from rigline.llm.words import combined

# Inclusive Unicode ranges per script. All other letters map to one additional fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x41, 0x2AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Oriya": [(0xB00, 0xB7F)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Sinhala": [(0xD80, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Lao": [(0xE80, 0xEFF)],
    "Tibetan": [(0xF00, 0xFFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
}
N_SCRIPTS = len(SCRIPT_RANGES) + 1
NGRAM_LENGTH = 4

_FIRSTS, _LASTS, _SCRIPTS = np.array(
    sorted(
        (*span, script_id)
        for script_id, spans in enumerate(SCRIPT_RANGES.values(), 1)
        for span in spans
    )
).T


class SpellingFeatures(NamedTuple):
    """Per-word letter counts (``letters``) and ``script``, and the n-grams ending at each character.

    Word ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``, including an end-of-word marker.
    ``is_counted`` is true only for letters and the first character after them. A mixed-script word
    is assigned the script listed last, so Kana takes precedence over Han.
    """

    letters: np.ndarray
    script: np.ndarray
    offsets: np.ndarray
    is_counted: np.ndarray
    grams: list[np.ndarray]


def extract_spelling_features(vocabulary: pa.Array, buckets: int) -> SpellingFeatures:
    """Lowercase a non-empty vocabulary and extract features, hashing n-grams into ``buckets``."""
    lowercase_words = pc.utf8_lower(vocabulary)
    text = " ".join(lowercase_words.to_numpy(zero_copy_only=False)) + " "
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    offsets = sizes_to_offsets(pc.utf8_length(lowercase_words).to_numpy() + 1)

    is_letter = np.strings.isalpha(code_points.view("<U1"))
    range_indices = np.searchsorted(_FIRSTS, code_points, side="right") - 1
    char_scripts = np.where(
        is_letter & (code_points <= _LASTS[range_indices]), _SCRIPTS[range_indices], 0
    )

    # Non-ASCII non-letters may be vowel signs or accents, so treat them as part of the word.
    symbols = np.where(is_letter | (code_points > 0x7F), code_points, 0).astype(
        np.uint64
    )
    follows_word_char = np.roll(symbols, 1) > 0
    ngram_hashes = np.zeros_like(symbols)
    ngram_buckets = []
    for length in range(1, NGRAM_LENGTH + 1):
        ngram_hashes = combined(
            np.roll(ngram_hashes, 1) * follows_word_char + np.uint64(length), symbols
        )
        ngram_buckets.append(((ngram_hashes >> 32) * buckets >> 32).view(np.int64))
    letter_counts = np.add.reduceat(is_letter, offsets[:-1], dtype=np.int64)
    word_scripts = np.maximum.reduceat(char_scripts, offsets[:-1])
    return SpellingFeatures(
        letter_counts,
        word_scripts,
        offsets,
        (symbols > 0) | follows_word_char,
        ngram_buckets,
    )
