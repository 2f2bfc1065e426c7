"""Byte-level BPE encoding and decoding with a two-tier lookup.

Each text is split into pre-tokens. A minimal perfect hash resolves those already in the vocabulary; the rest are
merged pair by pair, lowest rank first, using a heap over a linked list of their bytes. Pre-tokens are deduplicated
per chunk before either tier. Documents are encoded within their partitions, without a shuffle.
"""

import base64
import struct
import sys
from collections.abc import Iterable, Iterator, Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from barflow.llm.arrays import binary_array, binary_parts, list_array, list_parts
from barflow.llm.perfect_hash import PerfectHash
from barflow.llm.text import text_chunks, whole_text
from barflow.llm.tokens import TOKEN_ID, TokenCache, worker_token_cache

# Each match of this pattern is a pre-token. `ByteBpe.split` is a vectorized equivalent that handles a whole chunk.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_LETTER, _NUMBER, _WHITE = 1, 2, 3


def encode_documents(
    docs: DataFrame, tokenizer: "ByteBpe", *, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each document's full text into `doc_id` and token `ids`; `with_decoded` adds the decoded bytes.

    There are no special tokens. Null and empty texts produce no tokens. Each input row yields one output row, including
    duplicates and rows with a null ID. Encoding a pre-token of n bytes takes O(n log n) time in the worst case.
    """
    get_cache = worker_token_cache(docs.sparkSession)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            ids = tokenizer.encode(chunk["text"], get_cache())
            decoded = {"decoded": tokenizer.decode(ids)} if with_decoded else {}
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids, **decoded})

    schema = "doc_id long, ids array<int>" + (
        ", decoded binary" if with_decoded else ""
    )
    return docs.select(col("doc_id").cast("long"), whole_text()).mapInArrow(
        encode, schema
    )


def decode_documents(encoded: DataFrame, tokenizer: "ByteBpe") -> DataFrame:
    """Return `doc_id` and the bytes `decoded` from `ids`. Null lists are treated as empty; unknown IDs fail the job."""

    def decode(ids: pa.Array) -> pa.Array:
        return tokenizer.decode(ids)

    return encoded.select("doc_id", arrow_udf(decode, "binary")("ids").alias("decoded"))


class ByteBpe:
    """A byte-level BPE tokenizer in which each token's merge rank is also its ID."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        self._ranks = dict(ranks)
        self._table = PerfectHash.of(pa.array(list(ranks), pa.binary()))
        self._ids = np.array(list(ranks.values()), TOKEN_ID)
        self._classes = _character_classes()

    @staticmethod
    def from_file(path: str) -> "ByteBpe":
        """Load a rank file with one Base64-encoded token and its rank per line."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return ByteBpe({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, texts: pa.Array, cache: TokenCache) -> pa.ListArray:
        """Encode each text as token IDs. `cache` stores merged pre-tokens for reuse across calls."""
        pretokens, pretoken_offsets = self.split(texts)
        pretokens = pretokens.dictionary_encode()
        vocab_indices = self._table.find(pretokens.dictionary)
        misses = pretokens.dictionary.filter(vocab_indices < 0)
        merged_ids = cache.recall(
            misses, lambda uncached: pa.array(map(self._merge, uncached), pa.binary())
        )

        single_token_ids = binary_array(
            self._ids[vocab_indices], np.arange(len(vocab_indices) + 1)
        )
        ids_per_pretoken = pc.replace_with_mask(
            single_token_ids, pa.array(vocab_indices < 0), merged_ids
        )
        ids, id_offsets = binary_parts(
            ids_per_pretoken.take(pretokens.indices), TOKEN_ID
        )
        return list_array(ids.astype(np.int32), id_offsets[pretoken_offsets])

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token IDs to bytes."""
        values, offsets = list_parts(ids)
        vocab_indices = pc.index_in(
            pa.array(values, pa.int64(), from_pandas=True),
            pa.array(self._ids, pa.int64()),
        )
        if vocab_indices.null_count:
            raise ValueError(
                f"{vocab_indices.null_count} ids are not in the vocabulary"
            )
        data, token_offsets = binary_parts(self._table.keys.take(vocab_indices))
        return binary_array(data, token_offsets[offsets])

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize the texts, returning all `SPLIT_PATTERN` matches as bytes and each text's offsets into them."""
        data, byte_offsets = binary_parts(texts)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        text_starts = np.searchsorted(char_offsets, byte_offsets)
        classes = self._classes[code_points]
        is_text_boundary = np.zeros(len(code_points) + 1, bool)
        is_text_boundary[text_starts] = True

        # A match is a run of one character class, except that the last whitespace character before non-whitespace
        # is split from its run, and becomes the prefix of the next match if it is a plain space.
        is_start = is_text_boundary.copy()
        is_start[1:-1] |= classes[1:] != classes[:-1]
        is_last_whitespace = (
            (classes[:-1] == _WHITE) & (classes[1:] != _WHITE) & ~is_text_boundary[1:-1]
        )
        is_start[:-2] |= is_last_whitespace
        is_start[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
        for suffix in _CONTRACTIONS:
            positions = apostrophes
            for shift, letter in enumerate(suffix, 1):
                positions = positions[~is_text_boundary[positions + shift]]
                positions = positions[code_points[positions + shift] == ord(letter)]
            is_start[positions + 1], is_start[positions + 1 + len(suffix)] = False, True

        bounds = np.flatnonzero(is_start)
        return binary_array(data, char_offsets[bounds]), np.searchsorted(
            bounds, text_starts
        )

    def _merge(self, pretoken: bytes) -> bytes:
        """Apply BPE merges to one pre-token and return its packed IDs. Rank ties go to the leftmost pair."""
        get_rank, size = self._ranks.get, len(pretoken)
        # Segments form a doubly linked list indexed by start offset; `next_pos` is 0 for a segment removed by a merge.
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(pretoken[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, stop = heappop(heap)
            middle = next_pos[start]
            if not middle or next_pos[middle] != stop:
                continue
            next_pos[start], next_pos[middle], prev_pos[stop] = stop, 0, start
            if (
                start
                and (rank := get_rank(pretoken[prev_pos[start] : stop])) is not None
            ):
                heappush(heap, (rank, prev_pos[start], stop))
            if (
                stop < size
                and (rank := get_rank(pretoken[start : next_pos[stop]])) is not None
            ):
                heappush(heap, (rank, start, next_pos[stop]))

        ids, start = [], 0
        while start < size:
            stop = next_pos[start]
            ids.append(get_rank(pretoken[start:stop]))
            start = stop
        return struct.pack(f"<{len(ids)}I", *ids)


def _character_classes() -> np.ndarray:
    """Build a lookup table from code point to its character class in the split pattern; 0 means "other"."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    classes = np.zeros(len(code_points), np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_WHITE, r"\p{White_Space}+"),
    ):
        for match in regex.finditer(pattern, characters):
            classes[match.start() : match.end()] = char_class
    return classes
