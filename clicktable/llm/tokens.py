"""Encode text as token ids with a pretrained tokenizer."""

import json
from collections.abc import Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from clicktable.llm.batches import (
    to_list_array,
    to_string_array,
    counts_to_offsets,
    to_byte_buffer,
)

_WORDS_PER_CALL = 256


class Encoder:
    """Wrapper for a ``tokenizers`` file that is read once and shipped to executors as JSON. Adds no special tokens."""

    def __init__(self, path: str):
        self.definition = Path(path).read_text(encoding="utf-8")
        self.encodes_words_apart = _supports_wordwise_encoding(
            json.loads(self.definition)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. A byte-level vocabulary uses one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        return np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets into them.

        When it cannot change the result, each distinct word is encoded only once, which is several times faster.
        """
        if not self.encodes_words_apart:
            return self._encode_each(texts.to_pylist())
        data, offsets = to_byte_buffer(texts)
        is_word_start = _word_boundary_mask(data)
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = to_string_array(data, word_offsets).dictionary_encode()
        token_ids = self._encode_words(words.dictionary).take(words.indices)
        return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[
            word_offsets.searchsorted(offsets)
        ].astype(np.int64)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches, concatenating them only where the tokenizer is guaranteed to split them again."""
        data, offsets = to_byte_buffer(words)
        is_batch_start = ~_word_boundary_mask(data)[offsets]
        is_batch_start[::_WORDS_PER_CALL] = True
        token_ids, _ = self._encode_each(
            to_string_array(data, offsets[is_batch_start]).to_pylist()
        )
        return to_list_array(
            token_ids,
            counts_to_offsets(self._token_bytes[token_ids]).searchsorted(offsets),
        )

    def _encode_each(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        # A batch size of 1 keeps the tokenizer from using more than the task's own core.
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
            for text in texts
        )
        ids_by_text = [
            np.array(encoding.ids, np.uint32)
            for encoding in chain.from_iterable(encodings)
        ]
        return np.concatenate(
            [np.empty(0, np.uint32), *ids_by_text]
        ), counts_to_offsets([len(ids) for ids in ids_by_text])


def _supports_wordwise_encoding(config: dict) -> bool:
    """Return whether this is a plain byte-level tokenizer, which always splits where whitespace follows a word."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex")
        and not pre_tokenizer["add_prefix_space"]
    )
    added_tokens_within_words = all(
        all("!" <= char <= "~" for char in token["content"])
        and not (token["lstrip"] or token["rstrip"])
        for token in config["added_tokens"]
    )
    return bool(
        is_plain_byte_level
        and added_tokens_within_words
        and config["normalizer"] is None
    )


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where a space or newline follows a known non-whitespace character.

    Only printable ASCII and two-byte UTF-8 characters from U+00C0 onward count as known non-whitespace.
    """
    follows_word = np.zeros(len(data) + 1, bool)
    follows_word[1:] = (data > 0x20) & (data < 0x7F)
    follows_word[2:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    return follows_word & np.append((data == ord(" ")) | (data == ord("\n")), False)
