"""Chunked SentencePiece segmentation as a best-path (Viterbi) search in the max-plus semiring.

A path is a sequence of transitions between pieces. In a unigram model, a transition's weight is the
next piece's score. In a BPE model, it is 0 if encoding the two pieces together leaves them
unchanged and minus infinity otherwise, because BPE produces the unique segmentation in which this
holds for every adjacent pair (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
In both cases the best path matches the model's own segmentation.

The state at a boundary is the piece covering the preceding character, given as its start and end
offsets from the boundary. Pieces are short, so each boundary has few states.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from barloom.llm.tokens import WordCache, pack_ids

# SentencePiece's whitespace marker, and its unknown-token penalty relative to the lowest score.
SPACE = "▁"
UNKNOWN_PENALTY = 10

CACHE_BYTES = 64 << 20

_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

Span = tuple[int, int]


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model, serialised with and without normalisation, and its piece scores."""

    definition: bytes
    verbatim_definition: bytes
    scores: dict[str, float]
    is_bpe: bool

    @cached_property
    def longest(self) -> int:
        """The length of the longest piece."""
        return max(map(len, self.scores))

    @cached_property
    def _unknown_score(self) -> float:
        return min(self.scores.values()) - UNKNOWN_PENALTY

    @cached_property
    def _keeps_words_apart(self) -> bool:
        return all(map(_WORD.fullmatch, self.scores))

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        """The processor for the unmodified model, used to normalise text and decode ids."""
        return SentencePieceProcessor(model_proto=self.definition)

    @cached_property
    def ids(self) -> WordCache:
        """A cache of packed ids for normalised text that starts and ends on piece boundaries."""
        encode = SentencePieceProcessor(model_proto=self.verbatim_definition).encode
        return WordCache(lambda text: pack_ids(encode(text)), CACHE_BYTES)

    def ids_between_cuts(self, text: str) -> bytes:
        """Encode ``text`` via the ``ids`` cache, word by word if no piece spans multiple words."""
        return self.ids.joined(
            _WORD.findall(text) if self._keeps_words_apart else [text]
        )

    def ids_of_piece(self, piece: str) -> bytes:
        """Return the packed id of a piece, or the byte-fallback ids of an unknown character."""
        is_known = piece in self.scores
        return (
            pack_ids([self.processor.piece_to_id(piece)])
            if is_known
            else self.ids[piece]
        )

    def steps(self, previous: str, lookahead: str) -> list[tuple[int, float]]:
        """Return ``(length, weight)`` for each valid transition from the piece ``previous``.

        Candidate pieces are the prefixes of ``lookahead``.
        """
        prefixes = (lookahead[:size] for size in range(1, len(lookahead) + 1))
        pieces = [
            prefix for prefix in prefixes if len(prefix) == 1 or prefix in self.scores
        ]
        if not self.is_bpe:
            return [
                (len(piece), self.scores.get(piece, self._unknown_score))
                for piece in pieces
            ]
        previous_ids = self.ids_of_piece(previous)
        return [
            (len(piece), 0.0)
            for piece in pieces
            if self.ids[previous + piece] == previous_ids + self.ids_of_piece(piece)
        ]


def load_model(path: str) -> PieceModel:
    """Read a unigram or BPE model that has byte fallback and no user-defined or unused pieces."""
    model_bytes = Path(path).read_bytes()
    proto = ModelProto.FromString(model_bytes)
    piece_types = ModelProto.SentencePiece
    model_type = proto.trainer_spec.model_type
    if model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM):
        raise ValueError(f"{path} is neither a unigram nor a BPE model.")
    if not proto.trainer_spec.byte_fallback:
        raise ValueError(f"{path} has no byte fallback.")
    if any(
        piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
        for piece in proto.pieces
    ):
        raise ValueError(f"{path} has user-defined or unused pieces.")
    scores = {
        piece.piece: piece.score
        for piece in proto.pieces
        if piece.type == piece_types.NORMAL
    }
    proto.normalizer_spec.precompiled_charsmap = b""
    proto.normalizer_spec.add_dummy_prefix = False
    proto.normalizer_spec.remove_extra_whitespaces = False
    return PieceModel(
        model_bytes, proto.SerializeToString(), scores, model_type == TrainerSpec.BPE
    )


class Chunk:
    """The slice ``window[start:stop]`` of a normalised text, with the pieces that start in it.

    The window includes up to one maximum piece length of context on each side. A cut is a position
    that no piece spans, so every path passes through it. The text between the first and last cut
    adds the same weight for all boundary states, so the lattice is traversed only before the first
    cut and after the last.
    """

    def __init__(self, model: PieceModel, window: str, start: int, stop: int):
        self._model = model
        self._window = window
        self._start = start
        self._stop = stop
        self._steps = lru_cache(maxsize=4_096)(model.steps)
        self._first_cut = next(filter(self._is_cut, range(start, stop + 1)), None)
        if self._first_cut is not None:
            self._last_cut = next(filter(self._is_cut, range(stop, start - 1, -1)))

    def transfer_matrix(self) -> np.ndarray:
        """Return the best path weight from each entry to each exit state, up to a constant."""
        entries = self._states(self._start)
        exits = self._states(self._stop)
        if self._first_cut is None:
            return self._best_weights(entries, exits, self._stop)
        entry_weights = self._best_weights(
            entries, self._states(self._first_cut), self._first_cut
        )
        return entry_weights + self._best_weights(
            self._states(self._last_cut), exits, self._stop
        )

    def backtrace(self, entry_state: int, exit_state: int) -> bytes:
        """Return the packed ids along the best path between two transfer matrix states."""
        entry_span = self._states(self._start)[entry_state]
        exit_span = self._states(self._stop)[exit_state]
        if self._first_cut is None:
            return self._trace(entry_span, exit_span, self._stop)
        first_cut = self._first_cut
        last_cut = self._last_cut
        return (
            self._trace(entry_span, (first_cut, first_cut), first_cut)
            + self._model.ids_between_cuts(self._window[first_cut:last_cut])
            + self._trace((last_cut, last_cut), exit_span, self._stop)
        )

    def _states(self, boundary: int) -> list[Span]:
        """Return the states at ``boundary``. A cut carries no context, so it has one empty span."""
        window = self._window
        max_length = self._model.longest
        spans = [
            (start, end)
            for start in range(max(0, boundary - max_length), boundary)
            for end in range(boundary, min(start + max_length, len(window)) + 1)
            if end == start + 1 or window[start:end] in self._model.scores
        ]
        return (
            spans if any(end > boundary for _, end in spans) else [(boundary, boundary)]
        )

    def _is_cut(self, position: int) -> bool:
        return self._states(position) == [(position, position)]

    def _forward(self, entries: list[Span], stop: int) -> tuple[dict, dict[Span, Span]]:
        """Return the best path weights from all entry states and backpointers for the first."""
        weights = dict(zip(entries, np.where(np.eye(len(entries)), 0.0, -np.inf)))
        spans_by_end, backpointers = defaultdict(list), {}
        for entry in entries:
            spans_by_end[entry[1]].append(entry)

        def relax(previous: Span, span: Span, weight: float) -> None:
            candidate_weights = weights[previous] + weight
            if span not in weights:
                spans_by_end[span[1]].append(span)
            if span not in weights or candidate_weights[0] > weights[span][0]:
                backpointers[span] = previous
            weights[span] = np.maximum(
                weights.get(span, candidate_weights), candidate_weights
            )

        for position in range(min(spans_by_end), stop):
            lookahead = self._window[position : position + self._model.longest]
            for previous in spans_by_end.pop(position, []):
                for size, weight in self._steps(
                    self._window[previous[0] : position], lookahead
                ):
                    relax(previous, (position, position + size), weight)
                del weights[previous]
        for previous in spans_by_end.pop(stop, []):
            relax(previous, (stop, stop), 0.0)
        return weights, backpointers

    def _best_weights(
        self, entries: list[Span], exits: list[Span], stop: int
    ) -> np.ndarray:
        weights = self._forward(entries, stop)[0]
        unreachable = np.full(len(entries), -np.inf)
        return np.column_stack([weights.get(span, unreachable) for span in exits])

    def _trace(self, entry: Span, span: Span, stop: int) -> bytes:
        backpointers = self._forward([entry], stop)[1] if span != entry else {}
        ids = []
        while span != entry:
            ids.append(self._model.ids_of_piece(self._window[slice(*span)]))
            span = backpointers[span]
        return b"".join(reversed(ids))


def max_plus_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine the transfer matrices of two consecutive chunks. The product is associative."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def find_best_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the best path's state at every boundary of consecutive chunks, including both ends.

    Multiplies adjacent matrices pairwise and recurses on the half-sized problem. The state inside
    each pair is then recovered from the pair's entry and exit states.
    """
    if len(matrices) == 1:
        return list(map(int, np.unravel_index(matrices[0].argmax(), matrices[0].shape)))
    pairs = list(zip(matrices[::2], matrices[1::2]))
    outer_states = find_best_states(
        [max_plus_product(*pair) for pair in pairs] + list(matrices[2 * len(pairs) :])
    )
    states = []
    for (left, right), entry_state, exit_state in zip(
        pairs, outer_states, outer_states[1:]
    ):
        states += [
            entry_state,
            int((left[entry_state] + right[:, exit_state]).argmax()),
        ]
    return states + outer_states[len(pairs) :]
