"""Encode batches of text as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from daybook.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
    hash_spans,
    to_list_array,
    concat_ranges,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_MEMORY_BYTES = 64 << 20
_PIECES_PER_CALL = 512

_OTHER, _GAP, _VISIBLE, _LETTER, _PUNCTUATION = range(5)
_CLASSES = {
    # UTF-8 leading bytes that never start a whitespace character.
    **dict.fromkeys(
        [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)], _VISIBLE
    ),
    **dict.fromkeys(string.ascii_letters.encode(), _LETTER),
    **dict.fromkeys(string.punctuation.encode(), _PUNCTUATION),
    **dict.fromkeys(b" \n", _GAP),
}
_CLASS_OF_BYTE = bytes(_CLASSES.get(byte, _OTHER) for byte in range(256))


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(_CLASS_OF_BYTE), np.uint8)


def _is_word_start(byte_classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of byte offsets where a space or newline precedes a visible character in the same text."""
    is_start = np.zeros(len(byte_classes) + 1, bool)
    is_start[:-2] = (byte_classes[:-1] == _GAP) & (byte_classes[1:] >= _VISIBLE)
    is_start[offsets - 1] = False
    return is_start


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """Return the path to ``name`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
    )


class _TokenCache:
    """Cache of token ids per text piece. Pieces are looked up by hash, then compared to rule out collisions."""

    def __init__(self, tokenize: Callable[[pa.Array], pa.Array]) -> None:
        self._tokenize = tokenize
        self._forget()

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([b""], pa.large_binary()), pa.array(
            [[]], pa.list_(pa.uint32())
        )
        self._hashes, self._places = np.array([2**64 - 1], np.uint64), np.zeros(
            1, np.int32
        )

    def ids_of(self, unique_pieces: pa.Array) -> pa.Array:
        if self._pieces.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget()
        data, offsets = to_bytes_and_offsets(unique_pieces)
        hashes = hash_spans(data, offsets[:-1], np.diff(offsets))
        sort_order = np.argsort(hashes)
        cache_indices = np.empty(len(hashes), np.int32)
        slots = np.searchsorted(self._hashes, hashes[sort_order])
        cache_indices[sort_order] = self._places[slots]
        is_miss = pc.not_equal(
            self._pieces.take(cache_indices), unique_pieces
        ).to_numpy(zero_copy_only=False)[sort_order]
        miss_indices = sort_order[is_miss]
        cache_indices[miss_indices] = len(self._pieces) + np.arange(len(miss_indices))
        uncached = unique_pieces.take(miss_indices)
        batches = (
            uncached.slice(start, _PIECES_PER_CALL)
            for start in range(0, len(miss_indices), _PIECES_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._tokenize, batches)])
        self._pieces = pa.concat_arrays([self._pieces, uncached])
        self._hashes = np.insert(self._hashes, slots[is_miss], hashes[miss_indices])
        self._places = np.insert(
            self._places, slots[is_miss], cache_indices[miss_indices]
        )
        return self._ids.take(cache_indices)


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    A byte-level tokenizer never merges across the whitespace before a word, or between a letter and the
    punctuation after it. Texts are split at those boundaries, and each distinct piece is encoded once and
    cached. Other tokenizers fall back to encoding whole texts. Special token strings in the input are
    treated as ordinary text, so a document cannot inject control tokens.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.vocabulary_size = tokenizer.get_vocab_size()
        self._by_pieces = _is_plain_byte_level(tokenizer)
        self._token_bytes = np.array(
            [
                len(tokenizer.id_to_token(id_) or "")
                for id_ in range(self.vocabulary_size)
            ]
        )
        self._memory = _TokenCache(self._tokenize)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the offsets of the texts."""
        token_ids, offsets = (
            self._encode_cut(texts) if self._by_pieces else self._encode_whole(texts)
        )
        return np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode
        encoded = [
            np.array(encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE)
            for text in texts.to_pylist()
        ]
        return np.concatenate(encoded), lengths_to_offsets(
            [len(token_ids) for token_ids in encoded]
        )

    def _encode_cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_bytes_and_offsets(texts)
        byte_classes = _classify_bytes(data)
        is_boundary = _is_word_start(byte_classes, offsets)
        is_boundary[1:-1] |= (byte_classes[:-1] == _LETTER) & (
            byte_classes[1:] == _PUNCTUATION
        )
        is_boundary[offsets] = True
        split_offsets = np.flatnonzero(is_boundary)

        pieces = to_binary_array(data, split_offsets).dictionary_encode()
        encoded = self._memory.ids_of(pieces.dictionary)
        indices = pieces.indices.to_numpy()
        token_counts = np.diff(encoded.offsets).take(indices)
        token_ids = encoded.values.to_numpy().take(
            concat_ranges(encoded.offsets.to_numpy().take(indices), token_counts)
        )
        return (
            token_ids,
            lengths_to_offsets(token_counts)[np.searchsorted(split_offsets, offsets)],
        )

    def _tokenize(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece.

        Pieces that start a word are concatenated to the previous piece. The tokenizer still splits them
        at that boundary, and one long string is cheaper to encode than many short ones.
        """
        data, offsets = to_bytes_and_offsets(pieces)
        split_offsets = np.union1d(
            0, offsets[~_is_word_start(_classify_bytes(data), offsets)[offsets]]
        )
        segments = (
            to_binary_array(data, split_offsets).view(pa.large_string()).to_pylist()
        )
        [encoding] = self._tokenizer.encode_batch_fast(
            [segments], is_pretokenized=True, add_special_tokens=False
        )
        token_ids = np.array(encoding.ids, TOKEN_ID_DTYPE)
        return to_list_array(
            token_ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[token_ids]), offsets),
        )


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """Return an encoder, cached per process. The tokenizer file must exist at ``path`` on every executor."""
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)
