"""Cutting Arrow batches of texts into pieces that fit in a task's memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text that a task works on at a time; a longer text is a piece of its own.
PIECE_BYTES = 4_000_000


def pieces(batches: Iterable[pa.RecordBatch], column: int = 1, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in order, in batches whose texts in ``column`` hold about ``most`` bytes.

    What Arrow has kept of earlier batches goes back to the system, since workers live on from task to task.
    """
    for batch in batches:
        if batch.num_rows:
            sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
            cuts = (np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // most)) + 1).tolist()
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                yield batch.slice(start, end - start)
        del batch
        pa.default_memory_pool().release_unused()
