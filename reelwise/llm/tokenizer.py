"""Byte-level BPE tokenizer with a pretrained vocabulary."""

import base64
import os
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import tiktoken

from reelwise.llm.arrays import as_lists, sizes_to_offsets, from_lists
from reelwise.llm.words import to_string_array, utf8_bytes

# Pre-tokenization regex that the pretrained vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


@dataclass(frozen=True)
class Vocabulary:
    """Token-to-id mapping. The next unused id is the end-of-document token."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a ``.tiktoken`` rank file, by default from the TOKENIZER_DIR directory.

        The file is only needed on the driver.
        """
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Give the path of a vocabulary, or set TOKENIZER_DIR.")
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ) as file:
            return cls(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in map(str.split, file)
                }
            )

    @property
    def end_id(self) -> int:
        """The end-of-document token id, also used to pad incomplete sequences."""
        return max(self.ranks.values()) + 1

    @property
    def dtype(self) -> np.dtype:
        """The smallest little-endian dtype (uint16 or uint32) that fits every token id."""
        return np.dtype("<u2" if self.end_id < 2**16 else "<u4")

    def encoding(self) -> tiktoken.Encoding:
        """Build a tiktoken encoding with no special tokens, so text cannot encode to ``end_id``."""
        return tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )


class BatchEncoder:
    """Encodes batches of texts, running BPE only once per distinct word.

    `SPLIT_PATTERN` always splits before a space that follows a visible ASCII character, and has no
    lookbehind. Text can therefore be split at these boundaries and encoded independently.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._encode = vocabulary.encoding().encode_ordinary
        self._dtype = vocabulary.dtype
        self._end_id = vocabulary.end_id
        self._token_bytes = np.zeros(self._end_id, np.int64)
        self._token_bytes[list(vocabulary.ranks.values())] = list(
            map(len, vocabulary.ranks)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and per-text offsets."""
        raw_bytes, text_offsets = utf8_bytes(texts)
        is_boundary = _safe_split_mask(raw_bytes)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_string_array(
            np.frombuffer(raw_bytes, np.uint8), boundaries
        ).dictionary_encode()
        token_ids, word_offsets = from_lists(
            self._encode_words(words.dictionary).take(words.indices)
        )
        offsets = word_offsets[np.searchsorted(boundaries, text_offsets)]
        return np.insert(
            token_ids.to_numpy(), offsets[1:], self._end_id
        ), offsets + np.arange(len(offsets))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word.

        Adjacent words that meet at a safe split boundary share one encoder call. Their tokens are
        then mapped back to words by byte length.
        """
        raw_bytes, offsets = utf8_bytes(words)
        chunk_ranges = pairwise(offsets[~_safe_split_mask(raw_bytes)[offsets]].tolist())
        encoded = (
            self._encode(raw_bytes[start:end].decode()) for start, end in chunk_ranges
        )
        token_ids = np.fromiter(chain.from_iterable(encoded), self._dtype)
        return as_lists(
            token_ids,
            np.searchsorted(sizes_to_offsets(self._token_bytes[token_ids]), offsets),
        )


def _safe_split_mask(raw_bytes: bytes) -> np.ndarray:
    data = np.frombuffer(raw_bytes, np.uint8)
    is_safe = np.zeros(len(data) + 1, bool)
    is_safe[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    return is_safe
