"""Text chunking and word splitting on executors.

Tasks process texts in chunks of a few megabytes, so memory usage depends on the longest text, not the partition size.
A text is never truncated or split across chunks.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from barflow.functions.columns import ColumnOrName
from barflow.llm.arrays import (
    contiguous,
    hash_windows,
    splitmix64,
    offsets_of,
    ranges,
    row_numbers,
    row_sums,
    take_rows,
    to_numpy,
)

CHUNK_BYTES = 3 << 20
# Scoring uses smaller chunks because models hold several features per word in memory.
_SCORED_BYTES = 2 << 20


def whole_text(column: ColumnOrName = "text") -> Column:
    """Return the column aliased as `text`, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit("")).alias("text")


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks containing about `chunk_bytes` of `text` each."""
    _configure_memory_pool()
    for batch in batches:
        for start, stop in _chunk_bounds(batch["text"], chunk_bytes):
            yield batch.slice(start, stop - start)
    _configure_memory_pool()


def text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, column: ColumnOrName
) -> Column:
    """Apply `func` to a text column in chunks, using an Arrow UDF. Does not shuffle."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        _configure_memory_pool()
        results = [
            func(texts[start:stop])
            for start, stop in _chunk_bounds(texts, _SCORED_BYTES) or [(0, 0)]
        ]
        _configure_memory_pool()
        return pa.concat_arrays(results)

    return arrow_udf(apply_in_chunks, return_type)(whole_text(column))


def _configure_memory_pool() -> None:
    """Release unused Arrow memory and switch to NumPy's allocator, so both share freed memory in reused workers."""
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())


def _chunk_bounds(texts: pa.Array, chunk_bytes: int) -> list[tuple[int, int]]:
    byte_offsets = offsets_of(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = [
        *np.flatnonzero(np.diff(byte_offsets // chunk_bytes, prepend=-1)).tolist(),
        len(texts),
    ]
    return list(zip(boundaries[:-1], boundaries[1:], strict=True))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts, stored as a ragged array of `codes` that index into `distinct`.

    Per-word values are computed once for each distinct word and then looked up by code.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(texts: pa.Array | pa.ChunkedArray) -> "Words":
        """Split texts on ASCII whitespace (space and the control characters from tab to carriage return)."""
        word_lists = pc.ascii_split_whitespace(contiguous(texts))
        encoded = word_lists.flatten().dictionary_encode()
        words = Words(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            offsets_of(word_lists.value_lengths().to_numpy()),
        )
        return words.only(pc.binary_length(words.distinct).to_numpy() > 0)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def only(self, wanted: np.ndarray) -> "Words":
        """Filter each text's words by `wanted`, a boolean mask over the distinct words."""
        if wanted.all():
            return self
        keep_mask = wanted[self.codes]
        codes = (np.cumsum(wanted, dtype=np.int32) - 1)[self.codes[keep_mask]]
        return Words(
            self.distinct.filter(wanted),
            codes,
            offsets_of(row_sums(keep_mask, self.offsets)),
        )

    def of_texts(self, row_indices: np.ndarray) -> "Words":
        """Return the words of the texts at the given row indices."""
        return Words(self.distinct, *take_rows(self.codes, self.offsets, row_indices))

    def matching(self, pattern: str) -> np.ndarray:
        """Return a mask of the distinct words that contain a match for the RE2 pattern."""
        return to_numpy(pc.match_substring_regex(self.distinct, pattern))

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values`, which has one entry per distinct word, over the words of each text."""
        return row_sums(word_values[self.codes], self.offsets)

    def like_previous(self) -> np.ndarray:
        """Return a mask of the words that equal the previous word in the same text."""
        is_repeat = np.diff(self.codes, prepend=-1) == 0
        is_repeat[self.offsets[:-1][self.counts > 0]] = False
        return is_repeat

    def in_repeated_window(self, width: int) -> np.ndarray:
        """Return a mask of the words covered by an n-gram of `width` words that repeats within the same text.

        N-grams are compared by 64-bit hash and may overlap.
        """
        ngram_counts = np.maximum(self.counts - width + 1, 0)
        starts = ranges(self.offsets[:-1], ngram_counts)
        keys = hash_windows(splitmix64(self.codes), width)[starts] + row_numbers(
            offsets_of(ngram_counts)
        ).view(np.uint64)
        sorted_keys = np.sort(keys)
        repeated = starts[
            to_numpy(
                pc.is_in(
                    keys, pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
                )
            )
        ]
        covered = np.zeros(len(self.codes), bool)
        for shift in range(width):
            covered[repeated + shift] = True
        return covered
