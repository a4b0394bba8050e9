"""Byte-pair encoding and decoding of full texts, matching the ``tokenizers`` library's output.

Neither direction requires a shuffle. Each task runs new words through the backtracking encoder and
caches their token ids. Decoding looks up token bytes in an offset table.
"""

import re
import struct
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigline.llm.arrays import sizes_to_offsets
from rigline.llm.batches import (
    Columns,
    to_utf8_bytes,
    flatten_bytes,
    to_list_array,
    map_values,
)
from rigline.llm.columns import sanitize_text
from rigline.llm.vocabulary import WORD_END, Vocabulary

_PACKED_DTYPE = np.dtype("<u4")

# Per-task word cache limits: maximum number of entries and maximum word length.
_REMEMBERED_WORDS = 340_000
_REMEMBERED_LENGTH = 40


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    packed: bool = False,
    decode_again: bool = False,
) -> DataFrame:
    """Tokenize each text and return the ``keep`` columns, ``n_tokens`` and ``token_ids``.

    Null or empty text yields no tokens. Special tokens are not added, but any present in the text
    are encoded. Ids are returned as an array or, if ``packed``, as the little-endian uint32 bytes
    used in training shards. ``decode_again`` adds the :func:`decode_tokens` output in the same pass.

    Texts are never truncated and duplicate rows are preserved. Other columns are ignored
    regardless of their names, and empty input produces an empty result.
    """
    encoder = _TextEncoder(vocabulary)

    def encode(texts: pa.Array) -> Columns:
        ids = pa.array(
            map(encoder, texts.to_numpy(zero_copy_only=False)), pa.large_binary()
        )
        values, offsets = _unpack_token_ids(ids)
        decoded = (
            _decode(ids, vocabulary.spellings, vocabulary.separator)
            if decode_again
            else []
        )
        return [
            np.diff(offsets),
            ids if packed else to_list_array(offsets, values),
            *decoded,
        ]

    schema = f"n_tokens BIGINT, token_ids {'BINARY' if packed else 'ARRAY<INT>'}"
    return map_values(
        docs, sanitize_text(), encode, schema + ", decoded STRING" * decode_again, keep
    )


def decode_tokens(
    encoded_df: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and text ``decoded`` from ``token_ids``, including special tokens.

    Ids may be packed. Null gives "", null or unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    decode = partial(
        _decode, spellings=vocabulary.spellings, separator=vocabulary.separator
    )
    return map_values(encoded_df, F.col("token_ids"), decode, "decoded STRING", keep)


class _TextEncoder(dict):
    """Callable that encodes text as packed token ids. The dict caches recently seen words."""

    def __init__(self, vocabulary: Vocabulary):
        self._split = vocabulary.split
        self._special_tokens = vocabulary.special_tokens
        self._encoder = vocabulary.encoder
        self._end_mark = WORD_END * vocabulary.marks_word_ends
        longest_first = sorted(vocabulary.special_tokens, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def __call__(self, text: str) -> bytes:
        encoded = []
        for i, part in enumerate(self._special.split(text)):
            if i % 2:
                encoded.append(struct.pack("<I", self._special_tokens[part]))
            else:
                encoded += map(self.__getitem__, self._split(part))
        return b"".join(encoded)

    def __missing__(self, word: str) -> bytes:
        data = word.encode()
        tokens = self._encoder.encode(
            data[:-1].decode("latin-1") + chr(data[-1] + self._end_mark)
        )
        ids = struct.pack(f"<{len(tokens)}I", *tokens)
        if len(self) == _REMEMBERED_WORDS:
            self.clear()
        if len(word) <= _REMEMBERED_LENGTH:
            self[word] = ids
        return ids


def _unpack_token_ids(token_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if pa.types.is_list(token_ids.type):
        sizes = token_ids.value_lengths().fill_null(0).to_numpy()
        return token_ids.flatten().fill_null(-1).to_numpy(), sizes_to_offsets(sizes)
    data, offsets = flatten_bytes(token_ids.fill_null(b""))
    return data.view(_PACKED_DTYPE), offsets // _PACKED_DTYPE.itemsize


def _decode(
    token_ids: pa.Array, spellings: pa.BinaryArray, separator: bytes
) -> Columns:
    ids, offsets = _unpack_token_ids(token_ids)
    tokens = spellings.take(pa.array(ids, mask=(ids < 0) | (ids >= len(spellings))))
    if tokens.null_count:
        offsets = sizes_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
            offsets
        ]
    joined = pc.binary_join(to_list_array(offsets, tokens.drop_null()), separator)
    return [[text.decode(errors="replace") for text in to_utf8_bytes(joined)]]
