"""Golomb-Rice coding (power-of-two divisor) of sorted, uniformly distributed integers.

Each value takes about log2(mean gap) + 1.5 bits. All gap remainders are stored first, followed by
the unary-coded quotients, so both can be decoded with vectorized operations.
"""

import math
import struct

import numpy as np

_HEADER_FORMAT = "<IB"


def encode(values: np.ndarray) -> bytes:
    """Encode non-negative integers sorted in ascending order."""
    if not len(values):
        return struct.pack(_HEADER_FORMAT, 0, 0)
    gaps = np.diff(values.astype(np.int64), prepend=0)
    width = round(math.log2(max(math.log(2) * int(values[-1]) / len(values), 1)))
    low_bits = np.unpackbits(gaps.astype("<i8").view(np.uint8), bitorder="little")
    stop_positions = np.cumsum((gaps >> width) + 1) - 1
    unary = np.zeros(stop_positions[-1] + 1, np.uint8)
    unary[stop_positions] = 1
    bits = np.concatenate([low_bits.reshape(-1, 64)[:, :width].ravel(), unary])
    return struct.pack(_HEADER_FORMAT, len(values), width) + np.packbits(bits).tobytes()


def decode(encoded: bytes) -> np.ndarray:
    count, width = struct.unpack_from(_HEADER_FORMAT, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    low_bits = np.zeros((count, 64), np.uint8)
    low_bits[:, :width] = bits[: count * width].reshape(count, width)
    remainders = np.packbits(low_bits, bitorder="little").view("<i8")
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum(quotients << width | remainders)
