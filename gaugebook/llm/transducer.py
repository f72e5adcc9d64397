"""Byte-pair encoding as a lazily determinised finite-state transducer.

A token sequence is the encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes.
This defines a nondeterministic transducer: match a token byte by byte, and emit it if it can follow the previous one.
A deterministic state is the set of all active hypotheses, each holding its pending tokens and the prefix of the token
being matched. Leading tokens shared by all hypotheses are emitted immediately, so the lookahead is a few tokens and
a text is encoded in one pass, with one table lookup per byte.
"""

import marshal
import math
from array import array
from collections.abc import Mapping
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugebook.llm.arrays import (
    GOLDEN_RATIO_64,
    concat_texts,
    to_list_array,
    chunk_slices,
    take_lists,
)

Tokens = tuple[int, ...]
Hypotheses = tuple[tuple[Tokens, bytes], ...]

# The transducer resets once it exceeds this many transitions, which caps its memory at about 80 MB.
MAX_TRANSITIONS = 300_000

# Pre-tokens up to this length are encoded in vectorised batches, one byte of each per step.
_SHORT_BYTES = 48

_SLOT_BITS = 21

# The end-of-input symbol and the alphabet size. A transition's key is state * _SYMBOLS + symbol.
_END, _SYMBOLS = 256, 257

_SINGLE_BYTES = [bytes([byte]) for byte in range(256)]
_INITIAL_STATE: Hypotheses = (((), b""),)


def compile_merges(ranks: Mapping[bytes, int]) -> dict[int, tuple[int, int]]:
    """Map each multi-byte token's id to the ids of the two earlier tokens that merge into it."""
    merges = {}
    for token, rank in ranks.items():
        parts = [_SINGLE_BYTES[byte] for byte in token]
        while len(parts) > 2:
            pair_ranks = [
                ranks.get(left + right, math.inf) for left, right in pairwise(parts)
            ]
            if (min_rank := min(pair_ranks)) > rank:
                raise ValueError(f"the token {token!r} is not a merge of earlier ones")
            merge_index = pair_ranks.index(min_rank)
            parts[merge_index] += parts.pop(merge_index + 1)
        if len(parts) == 2:
            merges[rank] = ranks[parts[0]], ranks[parts[1]]
    return merges


class Transducer:
    """BPE transducer. ``ranks`` maps each token to its id and must cover all single bytes. Lower ids merge first."""

    def __init__(
        self, ranks: Mapping[bytes, int], merges: Mapping[int, tuple[int, int]]
    ):
        self._ranks, self._parts = ranks, merges
        self._merged = {parts: token for token, parts in merges.items()}
        self._starts = {
            token[:length] for token in ranks for length in range(1, len(token))
        }
        self._start_afresh()

    @property
    def lookahead(self) -> int:
        """The maximum number of pending tokens in any state built so far."""
        return max(map(len, self._states))

    def encode(self, pretoken: bytes) -> array:
        """Encode one pre-token of any length into token ids."""
        state, ids = 0, array("i")
        for symbol in chain(pretoken, [_END]):
            if len(self._keys) > MAX_TRANSITIONS:
                hypotheses = marshal.loads(self._readings[state])
                self._start_afresh()
                state = self._state(hypotheses)
            transition = self._transition(state * _SYMBOLS + symbol)
            ids += self._emitted[
                self._emitted_offsets[transition] : self._emitted_offsets[
                    transition + 1
                ]
            ]
            state = self._targets[transition]
        return ids

    def encode_all(self, pretokens: pa.BinaryArray) -> pa.ListArray:
        """Encode a batch of pre-tokens into lists of token ids, preserving input order."""
        is_long = pc.binary_length(pretokens).to_numpy() > _SHORT_BYTES
        short_pretokens = pretokens.filter(~is_long)
        chunks = [
            self._side_by_side(short_pretokens[rows].to_pylist())
            for rows in chunk_slices(short_pretokens)
        ]
        chunks += [
            to_list_array([np.array(self.encode(pretoken))])
            for pretoken in pretokens.filter(is_long).to_pylist()
        ]
        ids = pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()
        indices = (
            np.where(
                is_long, len(short_pretokens) + is_long.cumsum(), (~is_long).cumsum()
            )
            - 1
        )
        return take_lists(ids.offsets.to_numpy(), ids.values.to_numpy(), indices)

    def _side_by_side(self, pretokens: list[bytes]) -> pa.ListArray:
        if len(self._keys) > MAX_TRANSITIONS:
            self._start_afresh()
        data, offsets = concat_texts(pretokens)
        symbols = np.insert(data[: offsets[-1]].astype(np.int64), offsets[1:], _END)
        offsets += np.arange(len(offsets))
        path = np.empty(len(symbols), np.int32)
        positions = offsets[:-1]
        states = np.zeros(len(pretokens), np.int32)
        while len(positions):
            path[positions] = transition_ids = self._transitions(
                states * _SYMBOLS + symbols[positions]
            )
            is_active = symbols[positions] != _END
            positions = positions[is_active] + 1
            states = np.asarray(self._targets)[transition_ids[is_active]]
        emitted = take_lists(
            np.asarray(self._emitted_offsets), np.asarray(self._emitted), path
        )
        return pa.ListArray.from_arrays(emitted.offsets.take(offsets), emitted.values)

    def _transitions(self, keys: np.ndarray) -> np.ndarray:
        """Look up a batch of transitions in a direct-mapped cache, resolving misses one at a time."""
        slots = (keys.view(np.uint64) * GOLDEN_RATIO_64 >> (64 - _SLOT_BITS)).view(
            np.int64
        )
        transition_ids = self._slots[slots]
        misses = np.flatnonzero(np.asarray(self._keys)[transition_ids] != keys)
        self._slots[slots[misses]] = transition_ids[misses] = list(
            map(self._transition, keys[misses].tolist())
        )
        return transition_ids

    def _transition(self, key: int) -> int:
        if (transition_id := self._numbers.get(key)) is None:
            transition_id = self._numbers[key] = len(self._keys)
            emitted, hypotheses = self._determinise(
                marshal.loads(self._readings[key // _SYMBOLS]), key % _SYMBOLS
            )
            self._keys.append(key)
            self._targets.append(self._state(hypotheses))
            self._emitted.extend(emitted)
            self._emitted_offsets.append(len(self._emitted))
        return transition_id

    def _state(self, hypotheses: Hypotheses) -> int:
        """Return a state's id, registering the state if it is new.

        The last hypothesis ends on a token boundary. Its pending tokens determine all other hypotheses, so they
        serve as the state's key.
        """
        state_id = self._states.setdefault(hypotheses[-1][0], len(self._readings))
        if state_id == len(self._readings):
            # Serialised hypotheses use a fifth of the memory.
            self._readings.append(marshal.dumps(hypotheses))
        return state_id

    def _start_afresh(self) -> None:
        self._states, self._readings = {(): 0}, [marshal.dumps(_INITIAL_STATE)]
        self._numbers, self._slots = {}, np.zeros(1 << _SLOT_BITS, np.int32)
        self._keys, self._targets = array("i"), array("i")
        self._emitted, self._emitted_offsets = array("i"), array("i", [0])
        self._transition(_END)

    def _determinise(
        self, hypotheses: Hypotheses, symbol: int
    ) -> tuple[Tokens, Hypotheses]:
        """Consume a symbol and return the tokens to emit and the next hypotheses.

        Exactly one of the returned hypotheses ends on a token boundary.
        """
        if symbol == _END:
            return hypotheses[-1][0], _INITIAL_STATE
        partials, complete = [], None
        for pending, prefix in hypotheses:
            prefix += _SINGLE_BYTES[symbol]
            if prefix in self._starts:
                partials.append((pending, prefix))
            if complete is None and (token := self._ranks.get(prefix)) is not None:
                complete = (
                    pending + (token,)
                    if not pending or self._may_follow(pending[-1], token)
                    else None
                )
        n_common = len(complete)
        for pending, _ in partials:
            n_common = min(n_common, len(pending))
            while pending[:n_common] != complete[:n_common]:
                n_common -= 1
        return complete[:n_common], (
            *[(pending[n_common:], prefix) for pending, prefix in partials],
            (complete[n_common:], b""),
        )

    def _may_follow(self, left: int, right: int) -> bool:
        """Return whether ``right`` can follow ``left`` in a valid encoding.

        Undoes the merges along their boundary, latest first, and rejects the pair if a merge across the boundary
        would have taken priority.
        """
        merges = self._parts
        pair_ranks = self._merged
        rank_limit = math.inf
        while pair_ranks.get((left, right), math.inf) >= rank_limit:
            if left in merges and (left > right or right not in merges):
                rank_limit, left = left, merges[left][1]
            elif right in merges:
                # Ties are broken leftmost first, so an equal-rank merge across the boundary takes priority.
                rank_limit, right = right + 1, merges[right][0]
            else:
                return True
        return False
