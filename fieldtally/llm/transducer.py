"""Compiles a SentencePiece BPE model into a deterministic transducer whose transitions emit token counts.

A token sequence is the BPE encoding of its text if and only if no merge applies across any token boundary, which
depends only on the two adjacent tokens (Berglund, Martens and van der Merwe, 2024). This yields a nondeterministic
automaton over candidate tokenizations. The weighted subset construction (Mohri, 1997) determinizes it: each state is
a set of active hypotheses, each with a residual count of tokens that are complete but not yet emitted.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import sentencepiece

from fieldtally.llm.arrays import KeyIndex

# SentencePiece replaces spaces with this character and prepends one to each text.
SPACE_MARK = "▁"
# Terminates a text and resets to the start state. It is a surrogate, so it cannot occur in valid text.
END_MARK = "\ud800"
START_STATE = 0

_CODE_POINT_BITS = 21

# (current token prefix, bitmask of candidate tokens for that prefix, residual token count)
Hypothesis = tuple[str, int, int]
# (last token if the text ended here, residual token count in that case, active hypotheses)
State = tuple[str, int, tuple[Hypothesis, ...]]
_START_STATE: State = ("", 0, ())


@dataclass(frozen=True)
class BpeVocabulary:
    """A BPE vocabulary, sorted so that tokens with a common prefix occupy a contiguous range of bits."""

    spans: dict[str, tuple[int, int]]
    """Maps each prefix to the index of its first token and the number of tokens with that prefix."""
    right_parts: dict[str, tuple[str, float]]
    """Maps each token to the right part and rank of its final merge. The part is empty for single characters."""
    crossings: dict[tuple[str, str], list[tuple[float, int]]]
    """Maps (left part, next character) to each merge's rank and a bitmask of the following tokens it invalidates."""


def read_bpe_vocabulary(path: str | Path) -> BpeVocabulary:
    """Read a BPE `.model` file. It must use byte fallback and apply no normalization other than escaping spaces."""
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    if model.normalize(" ﬁ  A") != "  ﬁ  A".replace(
        " ", SPACE_MARK
    ) or not model.is_byte(model["<0x00>"]):
        raise ValueError(f"{path} normalises its input or does not fall back to bytes")
    reserved_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    normal_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in reserved_checks)
    ]
    return compile_vocabulary(
        {
            model.id_to_piece(piece_id): -model.get_score(piece_id)
            for piece_id in normal_ids
        }
    )


def compile_vocabulary(ranks: dict[str, float]) -> BpeVocabulary:
    """Compile a vocabulary from token ranks. The pair forming the lowest-ranked token merges first, leftmost on ties."""
    spans: dict[str, tuple[int, int]] = {}
    for index, token in enumerate(sorted(ranks)):
        for prefix in (token[: length + 1] for length in range(len(token))):
            start, count = spans.get(prefix, (index, 0))
            spans[prefix] = start, count + 1

    merges = {
        token: _find_last_merge(token, ranks) for token in ranks if len(token) > 1
    }
    tokens_by_head = defaultdict(list)
    for token in ranks:
        bit, head, merge_rank = spans[token][0] - spans[token[0]][0], token, math.inf
        while head:
            tokens_by_head[head].append((merge_rank, bit))
            head, merge_rank = merges.get(head, ("", ""))[0], ranks[head]

    crossings = defaultdict(list)
    for token, (left, right) in merges.items():
        invalid_mask = sum(
            1 << bit
            for merge_rank, bit in tokens_by_head[right]
            if ranks[token] <= merge_rank
        )
        crossings[left, right[0]].append((ranks[token], invalid_mask))
    right_parts = {
        token: (merges.get(token, ("", ""))[1], rank) for token, rank in ranks.items()
    }
    return BpeVocabulary(spans, right_parts, dict(crossings))


def _find_last_merge(token: str, ranks: dict[str, float]) -> tuple[str, str]:
    """Return the last pair that BPE merges when encoding the token's own characters."""
    parts, previous_rank = list(token), -math.inf
    while True:
        rank, pos = min(
            (ranks.get(parts[pos] + parts[pos + 1], math.inf), pos)
            for pos in range(len(parts) - 1)
        )
        if not previous_rank <= rank < math.inf or not all(
            part in ranks for part in parts
        ):
            raise ValueError(
                f"not a BPE vocabulary: merges in rank order do not make {token!r}"
            )
        if len(parts) == 2:
            return parts[0], parts[1]
        parts[pos : pos + 2], previous_rank = [parts[pos] + parts[pos + 1]], rank


class Transducer:
    """A transition table that is compiled lazily, since a full table over all of Unicode would be too large."""

    def __init__(self, rules: BpeVocabulary) -> None:
        self._rules = rules
        self.forget()

    def __len__(self) -> int:
        return len(self._transitions)

    def forget(self) -> None:
        """Clear all compiled transitions, invalidating every state id except `START_STATE`."""
        self._states = [_START_STATE]
        self._numbers = {_START_STATE: START_STATE}
        self._guesses: dict[Hypothesis, Hypothesis] = {}
        self._transitions = KeyIndex()
        self._outcomes = np.zeros((0, 2), np.int32)

    def run(
        self, states: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process rows of code points in lockstep, each from its own state. Return the final states and token counts."""
        counts = np.zeros(len(states), np.int64)
        for column in np.ascontiguousarray(code_points.T):
            keys = states << _CODE_POINT_BITS | column
            transition_ids = self._transitions.find(keys)
            if len(missing := np.flatnonzero(transition_ids < 0)):
                self._compile(np.unique(keys[missing]))
                transition_ids[missing] = self._transitions.find(keys[missing])
            outcomes = self._outcomes.take(transition_ids, axis=0)
            states = outcomes[:, 0].astype(np.int64)
            counts += outcomes[:, 1]
        return states, counts

    def _compile(self, keys: np.ndarray) -> None:
        outcomes = []
        for key in keys.tolist():
            state_id, code_point = divmod(key, 1 << _CODE_POINT_BITS)
            next_state, emitted = self._read(self._states[state_id], chr(code_point))
            next_state_id = self._numbers.setdefault(next_state, len(self._states))
            if next_state_id == len(self._states):
                self._states.append(next_state)
            outcomes.append((next_state_id, emitted))
        self._transitions.add(keys)
        if len(self) > len(self._outcomes):
            self._outcomes = np.resize(self._outcomes, (2 * len(self), 2))
        self._outcomes[len(self) - len(keys) : len(self)] = outcomes

    def _read(self, state: State, character: str) -> tuple[State, int]:
        """Compute one transition of the subset construction. Return the next state and the token count to emit."""
        last_token, residual, hypotheses = state
        spans = self._rules.spans
        if character not in spans:
            return _START_STATE, residual + (
                0 if character == END_MARK else len(character.encode())
            )

        extended = [(character, self._followers(last_token, character), residual)]
        for prefix, mask, count in hypotheses:
            if span := spans.get(prefix + character):
                extended.append(
                    (
                        prefix + character,
                        mask >> span[0] - spans[prefix][0] & (1 << span[1]) - 1,
                        count,
                    )
                )
        active = []
        for prefix, mask, count in extended:
            # The input so far has a unique BPE encoding, so exactly one hypothesis is a complete token.
            if mask & 1 and prefix in self._rules.right_parts:
                last_token, residual, mask = prefix, count + 1, mask - 1
            if mask:
                active.append((prefix, mask, count))
        emitted = min([residual, *(count for _, _, count in active)])
        rebased = ((prefix, mask, count - emitted) for prefix, mask, count in active)
        return (
            last_token,
            residual - emitted,
            tuple(self._guesses.setdefault(hyp, hyp) for hyp in rebased),
        ), emitted

    def _followers(self, token: str, character: str) -> int:
        """Return a bitmask of tokens starting with `character` that can follow `token` with no cross-boundary merge."""
        valid_mask = (1 << self._rules.spans[character][1]) - 1
        tail, merge_rank = token, math.inf
        while tail:
            for rank, invalid_mask in self._rules.crossings.get((tail, character), ()):
                if rank < merge_rank:
                    valid_mask &= ~invalid_mask
            tail, merge_rank = self._rules.right_parts[tail]
        return valid_mask
