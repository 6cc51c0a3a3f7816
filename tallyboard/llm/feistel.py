"""A keyed permutation of the integers in [0, bound), using a Feistel network with cycle walking."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

NUM_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A format-preserving cipher for one key. Set `inverse` to decrypt."""

    key: bytes = field(repr=False)
    inverse: bool = False

    def permute(self, value: int, bound: int, tweak: str) -> int:
        """Map `value` to an integer in [0, `bound`). Each combination of tweak and bound has its own permutation."""
        if not 0 <= value < bound:
            raise ValueError("the value must lie between 0 and the bound")
        modulus = math.isqrt(bound - 1) + 1
        num_bytes = modulus.bit_length() // 8 + 1
        keyed_hash = hashlib.shake_256(
            b"%d:%b%x:%b\0" % (len(self.key), self.key, bound, tweak.encode())
        )

        def round_function(round_index: int, half: int) -> int:
            state = keyed_hash.copy()
            state.update(bytes([round_index]) + half.to_bytes(num_bytes))
            return int.from_bytes(state.digest(num_bytes + 8))

        # The network permutes [0, modulus**2), which may exceed the bound. Cycle-walk until the value is in range.
        while True:
            left, right = divmod(value, modulus)
            for round_index in range(NUM_ROUNDS):
                if self.inverse:
                    left, right = (
                        right - round_function(NUM_ROUNDS - 1 - round_index, left)
                    ) % modulus, left
                else:
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            value = left * modulus + right
            if value < bound:
                return value

    def permute_symbols(self, text: str, alphabets: Sequence[str], tweak: str) -> str:
        """Permute the characters found in `alphabets` as one mixed-radix integer, keeping each in its own alphabet."""
        positions = [
            (i, alphabet)
            for i, symbol in enumerate(text)
            for alphabet in alphabets
            if symbol in alphabet
        ]
        value, bound = 0, 1
        for i, alphabet in positions:
            value = value * len(alphabet) + alphabet.index(text[i])
            bound = bound * len(alphabet)
        value = self.permute(value, bound, tweak)
        symbols = list(text)
        for i, alphabet in reversed(positions):
            value, digit = divmod(value, len(alphabet))
            symbols[i] = alphabet[digit]
        return "".join(symbols)
