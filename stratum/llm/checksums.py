"""CRC-32 of many joined texts at once.

A checksum of a text that grows at its end is a linear function of the checksum so far, and
this function depends only on how many bytes are added. So a few table look-ups extend a
whole array of checksums, without joining any text.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np


@lru_cache(1024)
def _shifts(length: int) -> np.ndarray:
    """What ``length`` further bytes make of each byte of a checksum, by place and value."""
    added = bytes(length)
    bits = np.array([zlib.crc32(added, 1 << bit) for bit in range(32)], np.uint32) ^ np.uint32(zlib.crc32(added))
    table = np.zeros((4, 256), np.uint32)
    for bit in range(32):
        place, value = divmod(bit, 8)
        table[place, np.arange(256) >> value & 1 == 1] ^= bits[bit]
    return table


class Endings:
    """Texts to put at the end of others whose checksums are known."""

    def __init__(self, texts: list[bytes]):
        self.checksums = np.fromiter(map(zlib.crc32, texts), np.uint32, len(texts))
        lengths, self._table = np.unique(np.fromiter(map(len, texts), np.int64, len(texts)), return_inverse=True)
        self._tables = np.array([_shifts(n) for n in lengths.tolist()], np.uint32).reshape(-1, 4, 256)

    def after(self, checksums: np.ndarray, which: np.ndarray) -> np.ndarray:
        """The checksums of texts with checksum ``checksums[i]``, each followed by text ``which[i]``."""
        table, joined = self._table[which], self.checksums[which]
        for place in range(4):
            joined ^= self._tables[table, place, checksums >> np.uint32(8 * place) & np.uint32(255)]
        return joined
