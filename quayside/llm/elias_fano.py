"""Compressed integer sequences with vectorised random access that needs no full decompression."""

from functools import cached_property

import numpy as np

# A value of up to this many bits fits in an eight-byte read starting at its first byte.
MAX_WIDTH = 56


class PackedInts:
    """Bit-packed integers, stored as fixed-width offsets from the minimum (frame-of-reference encoding)."""

    _HEADER_BYTES = 16

    def __init__(self, data: np.ndarray):
        self._least, self.width = data[: self._HEADER_BYTES].view("<i8").tolist()
        bits = data[self._HEADER_BYTES :]
        self._windows = np.ndarray(len(bits) - 7, "<i8", bits, strides=1)

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        minimum = int(values.min()) if len(values) else 0
        offsets = (values - minimum).astype("<i8")
        width = int(offsets.max(initial=0)).bit_length()
        if width > MAX_WIDTH:
            raise ValueError(f"The values span more than {MAX_WIDTH} bits.")
        bits = np.unpackbits(
            offsets.view(np.uint8).reshape(-1, 8),
            axis=1,
            count=width,
            bitorder="little",
        )
        return (
            np.array([minimum, width], "<i8").tobytes()
            + np.packbits(bits, bitorder="little").tobytes()
            + bytes(8)
        )

    def take(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        return (
            self._windows[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << self.width) - 1
        ) + self._least


class EliasFano:
    """Encoding of n sorted integers in [0, u] using about 2 + log2(u / n) bits each (Elias 1974, Fano 1971).

    The low bits of each value are stored directly. The high bits are stored in unary, with a one for each value
    and a zero for each increment.
    """

    _HEADER_BYTES = 16

    def __init__(self, data: np.ndarray):
        self._low_width, n_high_bytes = data[: self._HEADER_BYTES].view("<i8").tolist()
        self._unary = data[self._HEADER_BYTES :][:n_high_bytes]
        self._lows = PackedInts(data[self._HEADER_BYTES + n_high_bytes :])

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        mean_gap = int(values.max(initial=0)) // max(len(values), 1)
        low_width = min(max(mean_gap.bit_length() - 1, 0), MAX_WIDTH)
        one_positions = (values >> low_width) + np.arange(len(values))
        unary = np.zeros(one_positions.max(initial=0) + 1, np.uint8)
        unary[one_positions] = 1
        high_bytes = np.packbits(unary).tobytes()
        header = np.array([low_width, len(high_bytes)], "<i8").tobytes()
        return header + high_bytes + PackedInts.encode(values & (1 << low_width) - 1)

    def __len__(self) -> int:
        return len(self._highs)

    def take(self, indices: np.ndarray) -> np.ndarray:
        return self._highs[indices].astype(
            np.int64
        ) << self._low_width | self._lows.take(indices)

    def find(
        self, targets: np.ndarray, start: np.ndarray | int, stop: np.ndarray | int
    ) -> np.ndarray:
        """Return the index of each target within [`start`, `stop`), or -1 if it is absent.

        The high bits narrow the search to the few values that share them. A binary search on the low bits then
        finds the target's successor, the first value greater than or equal to it.
        """
        high_bits = np.minimum(targets >> self._low_width, len(self._firsts) - 2)
        low_bits = targets & (1 << self._low_width) - 1
        left = np.maximum(self._firsts[high_bits], start)
        right = np.minimum(self._firsts[high_bits + 1], stop)
        indices = np.full(len(targets), -1)
        pending = np.flatnonzero(left < right)
        left = left[pending]
        right = right[pending]
        low_bits = low_bits[pending]
        while len(pending):
            mid = (left + right) >> 1
            mid_values = self._lows.take(mid)
            hits = np.flatnonzero(mid_values == low_bits)
            indices[pending[hits]] = mid[hits]
            left = np.where(mid_values <= low_bits, mid + 1, left)
            right = np.where(mid_values >= low_bits, mid, right)
            active = np.flatnonzero(left < right)
            pending = pending[active]
            left = left[active]
            right = right[active]
            low_bits = low_bits[active]
        return indices

    @cached_property
    def _highs(self) -> np.ndarray:
        """Lazily built select-1 index: the number of zeros before each set bit."""
        one_positions = np.flatnonzero(np.unpackbits(self._unary).view(bool))
        return (one_positions - np.arange(len(one_positions))).astype(np.uint32)

    @cached_property
    def _firsts(self) -> np.ndarray:
        """Select-0 index: the start offset of each high-bits bucket. The last bucket is empty."""
        return np.concatenate([[0], np.cumsum(np.bincount(self._highs)), [len(self)]])
