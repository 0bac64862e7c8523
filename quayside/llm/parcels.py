"""Pack records of small integers into one compressed blob per destination to reduce shuffle size.

Blobs are byte-transposed (the first byte of every record, then the second, and so on), which compresses far better.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from zstandard import ZstdCompressor, ZstdDecompressor


def pack_records(columns: Sequence[np.ndarray], starts: np.ndarray) -> pa.Array:
    """Split the records into chunks at the `starts` offsets and compress each chunk into one blob."""
    compress = ZstdCompressor(level=1).compress
    records = (
        np.column_stack(columns).astype("<i8", order="C", copy=False).view(np.uint8)
    )
    return pa.array(
        [compress(chunk.T.copy()) for chunk in np.split(records, starts[1:])],
        pa.binary(),
    )


def unpack_records(
    blobs: pa.Array | pa.ChunkedArray, n_columns: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Decode the output of `pack_records` into the columns of all records and the start offset of each blob."""
    decompress = ZstdDecompressor().decompress
    record_size = 8 * n_columns
    chunks = [
        np.frombuffer(decompress(blob), np.uint8).reshape(record_size, -1)
        for blob in blobs.to_pylist()
    ]
    offsets = np.cumsum([0, *(chunk.shape[1] for chunk in chunks)])
    records = np.empty((offsets[-1], record_size), np.uint8)
    for start, stop in zip(offsets[-2::-1], offsets[::-1]):
        records[start:stop] = chunks.pop().T
    return list(records.view("<i8").T), offsets[:-1]
