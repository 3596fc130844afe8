"""Keyed permutation of the integers below an arbitrary bound, using a Feistel network (Black and Rogaway, 2002)."""

from __future__ import annotations

import hashlib
import math

_ROUNDS = 10


class FeistelPermutation:
    """Keyed permutation of ``range(size)``. Each ``tweak`` selects an independent permutation under the same key.

    A value is split into two mixed-radix digits with bases near the square root of ``size``. Rounds alternate between
    the digits, adding a keyed hash of one to the other. Out-of-range results are permuted again until they are in
    range (cycle walking).
    """

    def __init__(self, key: bytes, tweak: bytes, size: int):
        self._size = size
        base = math.isqrt(size - 1) + 1
        self._bases = base, -(-size // base)
        self._hash_bytes = base.bit_length() // 8 + 16
        self._keyed = hashlib.shake_256(
            b"".join(
                hashlib.sha256(part).digest() for part in (key, tweak, b"%x" % size)
            )
        )

    def shifted(self, value: int, steps: int) -> int:
        """Shift ``value`` cyclically by ``steps`` in the keyed order. A shift of 1 has no fixed points if size > 1."""
        return self.decrypt((self.encrypt(value) + steps) % self._size)

    def encrypt(self, value: int) -> int:
        return self._walk(value, range(_ROUNDS), 1)

    def decrypt(self, value: int) -> int:
        return self._walk(value, range(_ROUNDS)[::-1], -1)

    def _walk(self, value: int, rounds: range, sign: int) -> int:
        while True:
            digits = list(divmod(value, self._bases[1]))
            for round_idx in rounds:
                digit_idx = round_idx % 2
                hasher = self._keyed.copy()
                hasher.update(b"%d %x" % (round_idx, digits[1 - digit_idx]))
                shift = int.from_bytes(hasher.digest(self._hash_bytes))
                digits[digit_idx] = (digits[digit_idx] + sign * shift) % self._bases[
                    digit_idx
                ]
            value = digits[0] * self._bases[1] + digits[1]
            if value < self._size:
                return value
