"""Arrow batches cut into small pieces, so that Python workers stay small.

What is worked out about a text takes many times its bytes, and a worker that
waits for its next task keeps what it once needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import TypeVar

import pyarrow as pa

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


def pieces(batches: Iterable[Rows], rows: int = 1000, most_bytes: int = 1 << 20) -> Iterator[Rows]:
    """Parts of the batches, of at most so many rows, and of so many bytes unless one row is larger.

    Memory that Arrow no longer uses goes back to the system after each batch."""
    for batch in batches:
        parts = [batch.slice(start, rows) for start in range(0, len(batch), rows)][::-1]
        while parts:
            part = parts.pop()
            if len(part) > 1 and part.nbytes > most_bytes:
                half = len(part) // 2
                parts += [part.slice(half), part.slice(0, half)]
            else:
                yield part
        del batch
        pa.default_memory_pool().release_unused()
