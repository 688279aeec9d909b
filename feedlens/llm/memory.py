"""Keeping Python workers small, whatever the texts are like."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text that is worked on at once, and what a worker remembers about words.
BATCH_BYTES = 4 << 20
WORD_BYTES = 32 << 20


class WordMemory(dict):
    """What is known about each word; all is forgotten once it takes too much."""

    size = 0

    def make_room(self, limit: int = WORD_BYTES) -> None:
        """Forget everything if more than ``limit`` bytes are in use, by estimate."""
        if self.size > limit:
            self.clear()
            self.size = 0

    def learn(self, words: list[str], values: list, value_bytes: int) -> None:
        self.update(zip(words, values))
        self.size += (160 + value_bytes) * len(words) + sum(map(len, words))


def by_bytes(batch: pa.RecordBatch | pa.Array, texts: pa.Array, size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch | pa.Array]:
    """Cut a batch into slices whose ``texts`` hold about ``size`` bytes; a longer
    text is a slice of its own."""
    length = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    share = (np.cumsum(length) - length // 2) // size
    cuts = [0, *(np.flatnonzero(np.diff(share)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)
