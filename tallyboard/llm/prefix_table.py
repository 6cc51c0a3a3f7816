"""Single-pass byte-pair encoding (BPE) that finds the last token of every prefix instead of applying merges.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible, meaning
that encoding the pair's concatenated text yields the same two tokens. An Aho-Corasick automaton lists the
tokens that end at each position, and exactly one of them is compatible with the last token of the preceding
prefix. Backtracking through the table of these tokens gives the token ids.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import pairwise

import ahocorasick

# Sentinel for the start of the text and for characters that no token covers. Merges never cross it.
_BARRIER = -1

MAX_CACHED_PAIRS = 500_000

# One step in a token's merge history: the score of the next merge, and the first and last symbols before that merge.
MergeStep = tuple[float, str, str]


class PrefixTableEncoder:
    """BPE encoder equivalent to repeatedly merging the highest-scoring pair, taking the leftmost on ties."""

    def __init__(
        self,
        pieces: Mapping[int, str],
        scores: Mapping[str, float],
        byte_ids: Sequence[int],
    ) -> None:
        self._pieces = pieces
        self._scores = scores
        self._byte_ids = byte_ids
        self._stride = max(pieces) + 1
        self._steps: dict[int, list[MergeStep] | None] = {}
        self._verdicts: dict[int, bool] = {}
        self._automaton = ahocorasick.Automaton()
        for token, piece in pieces.items():
            self._automaton.add_word(piece, (token, len(piece) - 1))
        self._automaton.make_automaton()

    def encode(self, text: str) -> list[int]:
        """Encode `text` to token ids in linear time. Unknown characters fall back to the ids of their bytes."""
        pair_cache, stride = self._verdicts, self._stride
        last_tokens = [_BARRIER] * (len(text) + 1)
        resolved_end = -1
        for end, (token, end_offset) in self._automaton.iter(text):
            if end != resolved_end:
                prev_token = last_tokens[end - end_offset]
                is_compatible = pair_cache.get(prev_token * stride + token)
                if (
                    is_compatible
                    or is_compatible is None
                    and self._judge(prev_token, token)
                ):
                    last_tokens[end + 1], resolved_end = token, end

        ids, length = [], len(text)
        while length:
            token = last_tokens[length]
            if token == _BARRIER:
                length -= 1
                ids += [
                    self._byte_ids[byte] for byte in reversed(text[length].encode())
                ]
            else:
                length -= len(self._pieces[token])
                ids.append(token)
        return ids[::-1]

    def compatible(self, left: int, right: int) -> bool:
        """Return whether `right` can follow `left` in a BPE encoding.

        Replays both merge histories in score order and checks that no merge across the token boundary comes first.
        """
        right_steps = self._making_of(right)
        if right_steps is None or left == _BARRIER:
            return right_steps is not None
        left_steps, i, j = self._making_of(left), 0, 0
        while True:
            (left_score, _, tail), (right_score, head, _) = (
                left_steps[i],
                right_steps[j],
            )
            boundary_score = self._scores.get(tail + head, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)

    def _judge(self, left: int, right: int) -> bool:
        if len(self._verdicts) >= MAX_CACHED_PAIRS:
            self._verdicts.clear()
        is_compatible = self._verdicts[left * self._stride + right] = self.compatible(
            left, right
        )
        return is_compatible

    def _making_of(self, token: int) -> list[MergeStep] | None:
        """Return the merge steps that build a token from its characters, or None if the token is unreachable."""
        if token not in self._steps:
            symbols, steps = list(self._pieces[token]), []
            while True:
                pair_scores = [
                    self._scores.get(left + right, -math.inf)
                    for left, right in pairwise(symbols)
                ]
                best_score = max(pair_scores, default=-math.inf)
                steps.append((best_score, symbols[0], symbols[-1]))
                if best_score == -math.inf:
                    break
                index = pair_scores.index(best_score)
                symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
            self._steps[token] = steps if len(symbols) == 1 else None
        return self._steps[token]
