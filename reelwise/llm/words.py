"""Tokenization and word and n-gram hashing for batches of texts, operating on UTF-8 bytes."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwise.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    splitmix64,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _byte_class(pattern: bytes) -> bytes:
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


# Lookup tables of word bytes. Both exclude ASCII whitespace; ALPHANUMERIC also ASCII punctuation.
NON_SPACE = _byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _byte_class(rb"[0-9A-Za-z\x80-\xFF]")


class TokenizedTexts(NamedTuple):
    """A batch of tokenized texts, where word i is ``data[starts[i]:ends[i]]``.

    Text t spans the words ``bounds[t]:bounds[t + 1]`` and the bytes
    ``byte_bounds[t]:byte_bounds[t + 1]``, including an appended trailing space.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    byte_bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_idx, "right") - 1


def utf8_bytes(texts: pa.Array, suffix: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Concatenate texts with ``suffix`` after each; return bytes and offsets. Nulls become empty."""
    terminator, separator = (
        pa.scalar(value, pa.large_binary()) for value in (suffix, b"")
    )
    terminated = pc.binary_join_element_wise(
        texts.cast(terminator.type).fill_null(b""), terminator, separator
    )
    offsets = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
    return terminated.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, and the text offsets."""
    characters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return characters, sizes_to_offsets([len(text) for text in texts])


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from concatenated UTF-8 bytes and their offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def split_words(
    texts: pa.Array, word_bytes: bytes = NON_SPACE, lower: bool = False
) -> TokenizedTexts:
    """Tokenize texts into maximal runs of ``word_bytes``. ``lower`` lowercases A-Z only."""
    raw, byte_offsets = utf8_bytes(texts, b" ")
    in_word = np.frombuffer(b"\0" + raw.translate(word_bytes), bool)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    data = np.frombuffer(raw.lower() if lower else raw, np.uint8)
    return TokenizedTexts(
        data, starts, ends, np.searchsorted(starts, byte_offsets), byte_offsets
    )


def hash_words(words: TokenizedTexts) -> np.ndarray:
    """Compute a 64-bit hash of each whole word, reading it in eight-byte chunks."""
    padded = np.concatenate((words.data, np.zeros(8, np.uint8)))
    chunks = np.ndarray(len(words.data), "<u8", padded, strides=(1,))

    def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.astype(np.uint64)
        word_bytes = chunks[starts] << (8 * (8 - np.minimum(remaining, 8)))
        return splitmix64(word_bytes + remaining * _HASH_MULTIPLIER)

    lengths = words.ends - words.starts
    hashes = hash_chunks(words.starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, extra_chunks)
    offsets = 8 * concat_ranges(1, extra_chunks)
    np.add.at(
        hashes,
        word_idx,
        hash_chunks(words.starts[word_idx] + offsets, lengths[word_idx] - offsets),
    )
    return hashes


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Compute a 64-bit hash of every complete window of ``n`` consecutive words."""
    num_ngrams = max(len(word_hashes) - n + 1, 0)
    ngram_hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(n):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes += word_hashes[offset : offset + num_ngrams]
    return splitmix64(ngram_hashes)


def sorted_unique_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each row ascending and deduplicate it. Return the values and their new offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = run_start_mask(values)
    is_first[offsets[offsets < len(values)]] = True
    unique_idx = np.flatnonzero(is_first)
    return values[unique_idx], np.searchsorted(unique_idx, offsets)
