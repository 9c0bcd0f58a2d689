"""Keyed permutations over finite domains of any size.

A Feistel network permutes the smallest square that contains the domain. Cycle walking reapplies it until the
value falls inside the domain (Black and Rogaway, "Ciphers with arbitrary finite domains", 2002).
"""

import hashlib
import math
from collections.abc import Sequence

_ROUNDS = 10


class Cipher:
    """Format-preserving cipher that maps values to others in the same domain. Set ``reverse`` to decrypt."""

    def __init__(self, secret: str, reverse: bool = False):
        if not secret:
            raise ValueError("the secret must not be empty")
        self._key = hashlib.sha256(secret.encode()).digest()
        self._direction = -1 if reverse else 1

    def replace(
        self, values: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute ``values`` as one block, keeping each in its alphabet. Each ``tweak`` has its own permutation.

        The result is the adjacent block in a secret cyclic order, so the permutation has no fixed points.
        """
        rank, domain_size = 0, 1
        for value, alphabet in zip(values, alphabets, strict=True):
            rank = rank + domain_size * alphabet.index(value)
            domain_size = domain_size * len(alphabet)
        domain_key = hashlib.sha3_256(
            self._key + f"{domain_size:x}:{tweak}".encode()
        ).digest()
        position = _permute(rank, domain_size, domain_key, range(_ROUNDS), 1)
        rank = _permute(
            (position + self._direction) % domain_size,
            domain_size,
            domain_key,
            range(_ROUNDS)[::-1],
            -1,
        )
        replacements = []
        for alphabet in alphabets:
            rank, index = divmod(rank, len(alphabet))
            replacements.append(alphabet[index])
        return replacements


def _permute(value: int, domain_size: int, key: bytes, rounds: range, sign: int) -> int:
    """Apply the Feistel rounds with cycle walking. Reversing ``rounds`` and negating ``sign`` gives the inverse."""
    modulus = math.isqrt(domain_size - 1) + 1
    digest_size = modulus.bit_length() // 8 + 16
    halves = list(divmod(value, modulus))
    while True:
        for round_index in rounds:
            half_index = round_index % 2
            shift = hashlib.shake_256(
                key + f"{round_index}:{halves[1 - half_index]:x}".encode()
            ).digest(digest_size)
            halves[half_index] = (
                halves[half_index] + sign * int.from_bytes(shift)
            ) % modulus
        if (value := halves[0] * modulus + halves[1]) < domain_size:
            return value
