"""Tokenize text with the ``tokenizers`` library, caching the token ids of each distinct word.

Byte-level BPE never merges a character with the whitespace after it. Text can therefore be split at
those boundaries into pieces that are encoded independently, and most pieces recur.
"""

from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.arrays import sizes_to_offsets, concat_ranges
from tillhouse.llm.texts import as_strings, to_binary_array, flatten_to_bytes

# Size limit of each task's cache of encoded pieces.
_MEMORY_BYTES = 64 << 20

# Uncached pieces are concatenated into strings, which are sent to the tokenizer in batches.
_PIECES_PER_STRING = 64
_STRINGS_PER_CALL = 64

# Lookup table for the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAY_BE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])


class TextEncoder:
    """Encodes whole texts exactly as the library does, with no special tokens added.

    With ``split_special_tokens``, special token strings are encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str, split_special_tokens: bool = False):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = split_special_tokens
        self._token_bytes = _token_byte_lengths(self._tokenizer)
        self._pieces = pa.array([], pa.binary())
        self._ids = np.zeros(0, np.uint32)
        self._bounds = sizes_to_offsets([])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 texts into flat token ids and per-text offsets. Treat null as empty."""
        if self._token_bytes is None:
            return self._ask_library(as_strings(texts))
        data, text_offsets = flatten_to_bytes(texts)
        split_mask = _safe_split_mask(data)
        split_mask[text_offsets] = True
        piece_offsets = np.flatnonzero(split_mask)
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        ids, starts, sizes = self._recall_or_encode(pieces.dictionary)
        indices = pieces.indices.to_numpy()
        starts, sizes = starts[indices], sizes[indices]
        return (
            ids[concat_ranges(starts, sizes)],
            sizes_to_offsets(sizes)[np.searchsorted(piece_offsets, text_offsets)],
        )

    def _recall_or_encode(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return flat token ids and each distinct piece's start and size, encoding cache misses."""
        # Build the hash table from the batch and probe it with the cache to keep the table small.
        matches = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        uncached = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(uncached))

        new_ids, new_offsets = self._encode_pieces(*flatten_to_bytes(uncached))
        ids = np.concatenate([self._ids, new_ids])
        offsets = np.concatenate([self._bounds, len(self._ids) + new_offsets[1:]])
        if (
            ids.nbytes + offsets.nbytes + self._pieces.nbytes + uncached.nbytes
            <= _MEMORY_BYTES
        ):
            self._pieces = pa.concat_arrays([self._pieces, uncached])
            self._ids, self._bounds = ids, offsets
        return (
            ids,
            offsets[cache_indices],
            offsets[cache_indices + 1] - offsets[cache_indices],
        )

    def _encode_pieces(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_string_boundary = ~_safe_split_mask(data)[bounds]
        is_string_boundary[::_PIECES_PER_STRING] = True
        raw_bytes = data.tobytes()
        strings = [
            raw_bytes[start:end].decode()
            for start, end in pairwise(bounds[is_string_boundary].tolist())
        ]
        ids, _ = self._ask_library(strings)
        return ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), bounds)

    def _ask_library(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [np.zeros(0, np.uint32)], []
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            batch = strings[start : start + _STRINGS_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            sizes.extend(map(len, encodings))
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    np.uint32,
                )
            )
        return np.concatenate(ids), sizes_to_offsets(sizes)


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Mark which of the ``len(data) + 1`` offsets have ASCII whitespace after non-whitespace."""
    space_offsets = np.flatnonzero((data == 0x20) | ((data >= 0x09) & (data <= 0x0D)))
    prev_byte = data.take(space_offsets - 1, mode="clip")
    second_prev_byte = data.take(space_offsets - 2, mode="clip")
    mask = np.zeros(len(data) + 1, bool)
    mask[space_offsets] = (prev_byte > 0x20) & (
        (prev_byte < 0x80) | ~_MAY_BE_SPACE[second_prev_byte]
    )
    return mask


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return token byte lengths indexed by id, or None if the tokenizer is not plain byte-level BPE."""
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    vocabulary = tokenizer.get_vocab()
    added_tokens = tokenizer.get_added_tokens_decoder()
    is_plain_bpe = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(byte in vocabulary for byte in ByteLevel.alphabet())
        and not any(
            token.lstrip or token.rstrip or token.single_word
            for token in added_tokens.values()
        )
        and all(
            token.content.split() == [token.content] for token in added_tokens.values()
        )
    )
    if not is_plain_bpe:
        return None
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    sizes[list(added_tokens)] = [
        len(token.content.encode()) for token in added_tokens.values()
    ]
    return sizes
