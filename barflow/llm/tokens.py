"""Shared utilities for the two tokenizer operators: vocabulary file lookup and token ID caching."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from barflow.errors import MissingInputError
from barflow.llm.arrays import to_numpy

# Encoding of token IDs in binary columns.
TOKEN_ID = np.dtype("<u4")
CACHE_BYTES = 28 << 20
# Length in bytes. Longer words rarely repeat, so they are not worth caching.
_MAX_CACHED_WORD_LENGTH = 48
# Each entry stores two offsets and a hit count in addition to its word and token IDs.
_ENTRY_OVERHEAD = 12


def tokenizer_file(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise MissingInputError(
            f"set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return os.path.join(directory, filename)


class TokenCache:
    """A least-frequently-used (LFU) cache mapping words to packed token IDs, limited to `max_bytes`.

    Entries are stored in Arrow arrays, which use a quarter of the memory of the equivalent Python objects.
    """

    def __init__(self, max_bytes: int = CACHE_BYTES) -> None:
        self.max_bytes = max_bytes
        self._words = self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int32)

    @property
    def nbytes(self) -> int:
        return (
            self._words.total_values_length
            + self._ids.total_values_length
            + _ENTRY_OVERHEAD * len(self._uses)
        )

    def recall(self, words: pa.Array, encode: Callable[[list], pa.Array]) -> pa.Array:
        """Return packed token IDs for `words`, which must be distinct, calling `encode` only for cache misses."""
        keys = words.cast(pa.binary())
        key_indices = pc.index_in(self._words, keys)
        hits = np.flatnonzero(to_numpy(key_indices.is_valid()))
        hit_positions = key_indices.drop_null().to_numpy()
        self._uses[hits] += 1

        take_indices = np.full(len(keys), -1)
        take_indices[hit_positions] = np.arange(len(hits))
        misses = np.flatnonzero(take_indices < 0)
        take_indices[misses] = len(hits) + np.arange(len(misses))
        encoded = encode(to_numpy(words.take(misses)).tolist())
        token_ids = pa.concat_arrays([self._ids.take(hits), encoded]).take(take_indices)
        self._remember(keys.take(misses), encoded)
        return token_ids

    def _remember(self, words: pa.Array, token_ids: pa.Array) -> None:
        is_cacheable = pc.less_equal(pc.binary_length(words), _MAX_CACHED_WORD_LENGTH)
        self._words = pa.concat_arrays([self._words, words.filter(is_cacheable)])
        self._ids = pa.concat_arrays([self._ids, token_ids.filter(is_cacheable)])
        self._uses = np.pad(self._uses, (0, len(self._words) - len(self._uses)))
        if self.nbytes > self.max_bytes:
            self._forget_rarest()

    def _forget_rarest(self) -> None:
        """Evict the least-used entries down to 7/8 capacity. Ties keep older entries, as common words appear early."""
        sizes = (
            pc.binary_length(self._words).to_numpy()
            + pc.binary_length(self._ids).to_numpy()
            + _ENTRY_OVERHEAD
        )
        usage_order = np.argsort(-self._uses, kind="stable")
        keep_mask = np.zeros(len(sizes), bool)
        keep_mask[usage_order] = (
            np.cumsum(sizes[usage_order]) <= self.max_bytes * 7 // 8
        )
        self._words = self._words.filter(keep_mask)
        self._ids = self._ids.filter(keep_mask)
        self._uses = self._uses[keep_mask]


def worker_token_cache(spark: SparkSession) -> Callable[[], TokenCache]:
    """Return a getter for a cache that each Python worker reuses across tasks. Losing it only affects performance."""
    # Broadcast a plain dict: unlike task code, a broadcast TokenCache would require the package on the executors.
    cache_broadcast = spark.sparkContext.broadcast({})
    return lambda: cache_broadcast.value.setdefault("memo", TokenCache())
