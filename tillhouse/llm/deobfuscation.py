"""Deobfuscate words such as ``1d10t``, ``i d i o t`` or ``idiooot`` using Viterbi decoding.

Each input character has a few candidate decodings: a letter, a word boundary, or a deletion. Each
candidate has a cost in bits that reflects how unlikely that obfuscation is. A token forms a lattice
of candidates and is decoded as the path that minimizes candidate cost plus character language model
cost. Tokens are deduplicated within a batch and decoded together in a vectorized pass.
"""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    sizes_to_offsets,
    factorize,
    concat_ranges,
    find_run_offsets,
)
from tillhouse.llm.kneser_ney import (
    NGRAM_ORDER,
    SYMBOL_BITS,
    CharacterModel,
    build_letter_table,
    encode_symbols,
)
from tillhouse.llm.texts import (
    as_strings,
    to_code_points,
    from_code_points,
    iter_text_chunks,
)

# Maps digits and symbols to the letters they can replace. An asterisk masks a vowel.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}

_WORD_END, _NOTHING = 0, 1

# Replaces the spaces in a run of three or more single characters so the run stays one token.
_SOFT_SPACE = "\x00"
_SPACED_LETTERS_PATTERN = re.compile(r" \S \S(?: \S(?=[.,;:!?]*\s))+")

# Longer tokens are not real words in any language and are decoded in segments of this length.
_MAX_LATTICE_LENGTH = 96

# A character's context within its token, which determines its candidate decodings.
_ALONE, _LEADING, _INSIDE, _TRAILING, _DOUBLED, _STRETCHED = _PLACES = range(6)


def _get_candidate_letters(
    character: str, letter: int, context: int
) -> list[tuple[int, float]]:
    """Return the candidate decodings of a character as (code point, cost) pairs."""
    if character == " " or (context == _ALONE and not letter):
        return [(_WORD_END, 0)]
    if character == _SOFT_SPACE:
        return [(_NOTHING, 0), (_WORD_END, 4)]
    if letter:
        repeat_deletions = {_DOUBLED: [(_NOTHING, 9)], _STRETCHED: [(_NOTHING, 0.5)]}
        return [(letter, 0), *repeat_deletions.get(context, [])]
    substitutes = [ord(homoglyph) for homoglyph in HOMOGLYPHS.get(character, "")]
    if context in (_LEADING, _TRAILING):
        letter_cost, word_end_cost = (1, 6) if character.isdigit() else (5, 0)
        return [
            (_WORD_END, word_end_cost),
            *((code, letter_cost) for code in substitutes),
        ]
    deletion_cost = 0.5 if context != _INSIDE else 12 if substitutes else 3
    return [
        (_WORD_END, 12 if substitutes else 4),
        (_NOTHING, deletion_cost),
        *((code, 1) for code in substitutes),
    ]


class _Lattice(NamedTuple):
    """Candidate decodings for each position, stored in flat arrays.

    Position i has ``counts[i]`` entries in ``meanings`` (decoded code points) and ``prices`` (costs
    in bits), starting at offset ``firsts[i]``.
    """

    firsts: np.ndarray
    counts: np.ndarray
    meanings: np.ndarray
    prices: np.ndarray


class Deobfuscator:
    """Decodes texts into their most likely lowercase words, dropping all other characters."""

    def __init__(self, model: CharacterModel):
        self._model = model
        self._letters = build_letter_table()

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the decoded texts, with a space after every word. Nulls are treated as empty."""
        decoded_chunks = map(self._restore_texts, iter_text_chunks(as_strings(texts)))
        return pc.binary_join_element_wise(*decoded_chunks, "")

    def _restore_texts(self, texts: list[str]) -> pa.Array:
        joined = [
            _SPACED_LETTERS_PATTERN.sub(_join_spaced_letters, f" {text} ")
            for text in texts
        ]
        tokens = pc.utf8_split_whitespace(pa.array(joined, pa.string()))
        encoded = tokens.values.dictionary_encode()
        restored = self._restore_tokens(
            encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        words = pa.ListArray.from_arrays(tokens.offsets, restored.take(encoded.indices))
        return pc.binary_join(words, "")

    def _restore_tokens(self, tokens: np.ndarray) -> pa.Array:
        code_points = to_code_points(" ".join([*tokens, ""]))
        offsets = np.append(0, np.flatnonzero(code_points == ord(" ")) + 1)
        lattice = self._lattice(code_points, offsets)
        decoded = lattice.meanings[lattice.firsts]

        n_segments = (np.diff(offsets) - 1) // _MAX_LATTICE_LENGTH + 1
        segment_offsets = _MAX_LATTICE_LENGTH * concat_ranges(
            np.zeros_like(n_segments), n_segments
        )
        starts = np.repeat(offsets[:-1], n_segments) + segment_offsets
        ends = np.append(starts[1:], len(code_points))
        is_ambiguous = np.maximum.reduceat(lattice.counts, starts) > 1
        for positions, candidates in _viterbi(
            self._model, lattice, starts[is_ambiguous], ends[is_ambiguous]
        ):
            decoded[positions] = lattice.meanings[candidates]

        # Delimit tokens with newlines. Only the first word boundary after a letter emits a space.
        output = np.insert(decoded, offsets[1:], ord("\n"))
        output = output[output != _NOTHING]
        output[1:][(output[1:] == _WORD_END) & (output[:-1] > ord(" "))] = ord(" ")
        lines = from_code_points(output[output != _WORD_END])
        return pc.split_pattern(pa.array([lines]), "\n").values

    def _lattice(self, code_points: np.ndarray, offsets: np.ndarray) -> _Lattice:
        letters = self._letters.take(code_points)
        is_letter, sizes = letters > 0, np.diff(offsets)
        letter_cumsum = sizes_to_offsets(is_letter)
        after_letter = letter_cumsum[:-1] > np.repeat(
            letter_cumsum[offsets[:-1]], sizes
        )
        before_letter = letter_cumsum[1:] < np.repeat(letter_cumsum[offsets[1:]], sizes)
        contexts = np.array([_ALONE, _LEADING, _TRAILING, _INSIDE])[
            2 * after_letter + before_letter
        ]

        lowercased = np.where(is_letter, letters, code_points)
        is_repeat = np.zeros(len(code_points) + 2, bool)
        is_repeat[2:-1] = (lowercased[1:] == lowercased[:-1]) & (
            is_letter | (contexts == _INSIDE)
        )[1:]
        contexts[is_repeat[1:-1]] = _DOUBLED
        contexts[is_repeat[1:-1] & (is_repeat[:-2] | is_repeat[2:])] = _STRETCHED

        unique_keys, inverse = factorize(code_points * len(_PLACES) + contexts)
        candidates = [
            _get_candidate_letters(chr(code), int(self._letters[code]), context)
            for code, context in (
                divmod(key, len(_PLACES)) for key in unique_keys.tolist()
            )
        ]
        counts = np.array(list(map(len, candidates)))
        decodings, costs = np.concatenate(candidates).T
        return _Lattice(
            sizes_to_offsets(counts)[inverse],
            counts[inverse],
            decodings.astype(np.uint32),
            costs,
        )


def _join_spaced_letters(run: re.Match) -> str:
    return " " + run[0][1:].replace(" ", _SOFT_SPACE)


def _viterbi(
    model: CharacterModel, lattice: _Lattice, starts: np.ndarray, ends: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each segment's minimum-cost path as arrays of positions and candidate indices.

    A path's state is the n-gram context used to predict the next letter. When several paths in a
    segment reach the same state, all but the lowest-cost one are pruned.
    """
    symbols = encode_symbols(lattice.meanings).astype(np.uint64)
    segment_ids = np.arange(len(starts))
    states = np.zeros(len(starts), np.uint64)
    costs = np.zeros(len(starts))
    active, history = segment_ids, []
    while len(active):
        active_positions = starts[segment_ids[active]] + len(history)
        parents = np.repeat(active, lattice.counts[active_positions])
        candidates = concat_ranges(
            lattice.firsts[active_positions], lattice.counts[active_positions]
        )
        segment_ids = segment_ids[parents]
        states = states[parents]
        emitted = symbols[candidates]
        ngrams = np.where(emitted == _NOTHING, 0, states << SYMBOL_BITS | emitted)
        unique_ngrams, inverse = factorize(ngrams)
        costs = (
            costs[parents]
            + lattice.prices[candidates]
            + model.bits(unique_ngrams)[inverse]
        )
        next_states = (ngrams & (2 ** (SYMBOL_BITS * (NGRAM_ORDER - 1)) - 1)) * (
            emitted != _WORD_END
        )
        states = np.where(emitted == _NOTHING, states, next_states)

        survivors = _argmin_by_key(segment_ids << 32 | factorize(states)[1], costs)
        segment_ids = segment_ids[survivors]
        states = states[survivors]
        costs = costs[survivors]
        positions = starts[segment_ids] + len(history)
        at_end = positions + 1 == ends[segment_ids]
        finished = np.flatnonzero(at_end)
        active = np.flatnonzero(~at_end)
        best_paths = finished[_argmin_by_key(segment_ids[finished], costs[finished])]
        history.append(
            (positions, candidates[survivors], parents[survivors], best_paths)
        )

    backtrace, paths = [], active
    for positions, candidates, parents, best_paths in reversed(history):
        paths = np.append(paths, best_paths)
        backtrace.append((positions[paths], candidates[paths]))
        paths = parents[paths]
    return backtrace


def _argmin_by_key(keys: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the first minimum cost for each key, in ascending key order."""
    order = np.argsort(keys, kind="stable")
    offsets = find_run_offsets(keys[order])
    costs = costs[order]
    min_indices = order[
        costs == np.repeat(np.minimum.reduceat(costs, offsets[:-1]), np.diff(offsets))
    ]
    return min_indices[find_run_offsets(keys[min_indices])[:-1]]
