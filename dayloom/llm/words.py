"""Tokenize text into words, defined as maximal runs of characters other than ASCII whitespace."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from dayloom.llm.arrays import lengths_to_offsets


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words, where text `i` is `vocabulary[ids[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        return hash_strings(self.vocabulary)[self.ids]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. The input must not contain nulls."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    is_word = pc.binary_length(encoded.dictionary).to_numpy()[ids] > 0
    return TokenizedTexts(
        encoded.dictionary,
        ids[is_word],
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def hash_strings(strings: pa.Array | Sequence[str]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    if isinstance(strings, pa.Array):
        encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    else:
        encoded = map(str.encode, strings)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))
