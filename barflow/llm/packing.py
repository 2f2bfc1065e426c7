"""Pack tokenized documents into fixed-capacity training sequences.

`token_pieces` tokenizes and splits documents, `pack_pieces` assigns each piece a slot, and `assemble_sequences`
concatenates the token ids. Packing is global, although only the length histogram is collected to the driver (see
`packing_plan`): the plan reserves slots by length, and the n-th piece of a length takes the n-th slot for that length.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    get,
    pmod,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from barflow.functions.columns import nested_literal
from barflow.llm.arrays import (
    binary_array,
    binary_parts,
    offsets_of,
    ranges,
    row_numbers,
)
from barflow.llm.packing_plan import Pattern, plan_sequences
from barflow.llm.staging import materialise
from barflow.llm.text import Words, text_chunks, whole_text
from barflow.llm.tokens import TOKEN_ID, TokenCache, worker_token_cache
from barflow.sources.tables import create_summary_df

_WORDS_PER_CALL = 256
_PROBE_TEXT = " It's  two\tWords,\n\n1 2 ! See e.g. this...\r\n"


def token_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split any that exceed `capacity` into full pieces and a remainder.

    Returns doc_id, `piece` (zero-based), `start` (token offset in the document), `length` and `ids` (little-endian
    unsigned 32-bit integers). A null or empty text yields one piece containing `end_id`. Every input row counts as a
    document, even if it is a duplicate or has a null id. `tokenizer_path` points to a `tokenizers` library file; no
    special tokens are added.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer_json = tokenizer.to_str()
    by_word = _supports_word_level_encoding(tokenizer)
    get_cache = worker_token_cache(docs.sparkSession)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        task_tokenizer = None
        for chunk in text_chunks(batches):
            task_tokenizer = task_tokenizer or Tokenizer.from_str(tokenizer_json)
            texts = chunk["text"]
            ids, offsets = (
                _ids_by_word(task_tokenizer, texts, get_cache())
                if by_word
                else _ids_by_text(task_tokenizer, texts)
            )
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))

            pieces_per_doc = -(-np.diff(offsets) // capacity)
            doc_indices = row_numbers(offsets_of(pieces_per_doc))
            piece_indices = ranges(np.zeros(len(chunk), np.int64), pieces_per_doc)
            bounds = np.append(
                offsets[doc_indices] + piece_indices * capacity, len(ids)
            )
            fields = {
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": np.diff(bounds),
            }
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    **fields,
                    "ids": binary_array(ids, bounds),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), whole_text())
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces (doc_id, piece, length, ...), aiming to minimise the sequence count.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Length ties are broken by doc_id and piece, and
    duplicate rows each get a slot. Existing `sequence_id` and `offset` columns are replaced; all others are preserved.
    """
    pieces = materialise(pieces.drop("sequence_id", "offset"))
    lengths = when(col("length").between(1, capacity), col("length")).otherwise(0)
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(lengths).count().collect():
        counts[length] = count
    if counts[0]:
        raise ValueError(
            f"{counts[0]} pieces do not have a length from 1 to {capacity}"
        )

    schema = "length long, first_rank long, places long, first_sequence long, each long, first_offset long"
    slots = create_summary_df(
        pieces.sparkSession, _slot_assignments(plan_sequences(counts)), schema
    )
    joined = _rank_within_length(pieces, counts).join(broadcast(slots), "length")
    return joined.where("rank >= first_rank AND rank < first_rank + places").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div each AS sequence_id",
        "first_offset + (rank - first_rank) % each * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its `ids`, plus the `doc_ids` and `offsets` of its pieces for attention masks."""
    sequences = packed.groupBy("sequence_id").agg(
        expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS p")
    )
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(p.ids, X'', (a, b) -> concat(a, b)) AS ids",
        "p.doc_id AS doc_ids",
        "p.offset AS offsets",
    )


def _rank_within_length(pieces: DataFrame, counts: np.ndarray) -> DataFrame:
    """Return each piece as a struct `row`, with its `length` and zero-based `rank` among pieces of that length.

    To avoid skew, frequent lengths are salted in proportion to their frequency, so no single task ranks all their
    pieces. There are at most capacity + 2 * partitions salted keys.
    """
    n_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts_per_length = nested_literal(
        (1 + counts * 2 * n_partitions // max(counts.sum(), 1)).tolist(), "array<int>"
    )
    salt = pmod(
        xxhash64("doc_id", "piece"), get(salts_per_length, col("length").cast("int"))
    )
    salted = pieces.select(struct("*").alias("row"), "length", salt.alias("stripe"))

    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("stripe"))
    bucket_sizes = salted.groupBy("length", "stripe").count()
    bucket_offsets = bucket_sizes.select(
        "length", "stripe", (running_total - col("count")).alias("earlier")
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "stripe").orderBy("row.doc_id", "row.piece")
    )
    joined = salted.join(broadcast(bucket_offsets), ["length", "stripe"])
    return joined.select(
        "row", "length", (col("earlier") + row_number - 1).alias("rank")
    )


def _slot_assignments(plan: Sequence[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and target slots for each length in each pattern."""
    next_rank, first_sequence = Counter(), 0
    for lengths, n_sequences in plan:
        first_offset = 0
        for length, per_sequence in Counter(lengths).items():
            yield length, next_rank[
                length
            ], n_sequences * per_sequence, first_sequence, per_sequence, first_offset
            next_rank[length] += n_sequences * per_sequence
            first_offset += length * per_sequence
        first_sequence += n_sequences


def _supports_word_level_encoding(tokenizer: Tokenizer) -> bool:
    """Check that the tokenizer ignores whitespace and case and splits off punctuation, as `_ids_by_word` assumes."""
    probe = pa.array([_PROBE_TEXT])
    return np.array_equal(
        _ids_by_text(tokenizer, probe)[0],
        _ids_by_word(tokenizer, probe, TokenCache())[0],
    )


def _ids_by_text(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    rows = [
        np.array(tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID)
        for text in texts.to_pylist()
    ]
    return np.concatenate(rows), offsets_of(np.array([len(row) for row in rows]))


def _ids_by_word(
    tokenizer: Tokenizer, texts: pa.Array, cache: TokenCache
) -> tuple[np.ndarray, np.ndarray]:
    """Return the same ids as `_ids_by_text`, calling the tokenizer only for words missing from the cache."""
    words = Words.of(texts)
    parts = Words.of(_normalise_words(words.distinct))
    ids, offsets = binary_parts(
        cache.recall(parts.distinct, partial(_encode_words, tokenizer)), TOKEN_ID
    )
    for level in (parts, words):
        ids, offsets = binary_parts(
            binary_array(ids, offsets).take(level.codes), TOKEN_ID
        )
        offsets = offsets[level.offsets]
    return ids, offsets


def _normalise_words(words: pa.Array) -> pa.Array:
    """Normalise "Word," to "word ,", which nearly halves the number of distinct words. Only ASCII is modified."""
    data, offsets = binary_parts(words)
    data = np.append(data, np.uint8(0))
    starts = offsets[:-1]
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    data[starts[is_letter[starts] & (data[starts + 1] < 0x80)]] |= 0x20
    punctuation_indices = (
        np.flatnonzero(
            is_letter[:-1] & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
        )
        + 1
    )
    spaced = np.insert(data[:-1], punctuation_indices, ord(" "))
    return binary_array(
        spaced, offsets + np.searchsorted(punctuation_indices, offsets)
    ).view(pa.string())


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> pa.Array:
    encoded = [pa.array([], pa.binary())]
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[start : start + _WORDS_PER_CALL]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(
            np.array(encoding.word_ids), np.arange(len(batch) + 1)
        )
        encoded.append(binary_array(np.array(encoding.ids, TOKEN_ID), offsets))
    return pa.concat_arrays(encoded)
