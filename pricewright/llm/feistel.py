"""Keyed permutations of any finite range, from a Feistel network with cycle walking (Black and Rogaway, 2002)."""

from __future__ import annotations

import hashlib
import math

_ROUNDS = 10


class KeyedPermutation:
    """A keyed pseudorandom permutation of ``range(size)``. Each tweak selects an independent permutation."""

    def __init__(self, key: bytes, tweak: str, size: int) -> None:
        self._size = size
        self._side = math.isqrt(size - 1) + 1
        self._half_bytes = self._side.bit_length() // 8 + 1
        context = hashlib.sha256(f"{size:x}:{tweak}".encode()).digest()
        self._keyed = hashlib.shake_256(hashlib.sha256(key).digest() + context)

    def forward(self, value: int) -> int:
        while True:
            left, right = divmod(value, self._side)
            for round_index in range(_ROUNDS):
                left, right = (
                    right,
                    (left + self._scramble(round_index, right)) % self._side,
                )
            if (value := left * self._side + right) < self._size:
                return value

    def backward(self, value: int) -> int:
        while True:
            left, right = divmod(value, self._side)
            for round_index in reversed(range(_ROUNDS)):
                left, right = (
                    right - self._scramble(round_index, left)
                ) % self._side, left
            if (value := left * self._side + right) < self._size:
                return value

    def neighbour(self, value: int, step: int) -> int:
        """Return the value ``step`` positions ahead in the permuted order.

        Unlike ``forward``, a step of one has no fixed points, provided that ``size`` is greater than one.
        """
        return self.backward((self.forward(value) + step) % self._size)

    def _scramble(self, round_index: int, half: int) -> int:
        state = self._keyed.copy()
        state.update(bytes([round_index]) + half.to_bytes(self._half_bytes))
        return int.from_bytes(state.digest(self._half_bytes + 8))
