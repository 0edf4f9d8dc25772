"""Arrow batches of texts in small pieces, and of vectors as matrices."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_ROWS = 512


def slices(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``parts`` in batches of at most 512, without copying them.

    Spark sends thousands of rows at once.  What a task derives from them,
    often larger than the texts, is then held for a few hundred only.
    """
    for part in parts:
        for start in range(0, len(part), _ROWS):
            yield part.slice(start, _ROWS)


def text_slices(parts: Iterable[pa.RecordBatch], size: int, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``parts`` in batches of about ``size`` bytes of text, for work on many texts at once.

    A longer text ends its batch.  The column must not hold nulls.
    """
    for part in parts:
        if not len(part):
            continue
        texts = part[column]
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset :][: len(part) + 1].astype(np.int64)
        number = (offsets[:-1] - offsets[0]) // size
        cuts = np.r_[0, np.flatnonzero(np.diff(number)) + 1, len(part)]
        for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            yield part.slice(start, end - start)


def matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of equally long lists of numbers as a matrix of doubles."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
