"""Look up the corpus-wide frequency of each document's keys (words, shingles).

A join would shuffle one row per occurrence, twice. Instead, documents are partitioned into blocks of a few megabytes.
Each block pre-aggregates its keys and sends the packed counts to shards partitioned by hash range; each shard sums the
counts and returns the totals to the requesting blocks. Even a hot key is shuffled only once per block. As the corpus
grows, blocks and shards grow in number, not in size.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from barflow.functions.columns import aliased_columns, nested_literal
from barflow.llm.arrays import binary_array, binary_parts, offsets_of
from barflow.llm.staging import materialise

BLOCK_BYTES = 5 << 20
_BYTES_PER_ROW = 32
_BANDS = 32

CountFn = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
FinalizeFn = Callable[[pa.Table, np.ndarray], pa.Table]


def with_corpus_counts(
    texts: DataFrame,
    tally: CountFn,
    finalize: FinalizeFn,
    schema: str,
    *,
    exact: bool,
    by_length: bool = False
) -> DataFrame:
    """Apply `finalize(block, totals)` to each block of `texts`, which must have a `doc_id` and a `whole_text` column.

    `tally(block)` must return the block's distinct 64-bit hashes in ascending order and their counts, regardless of row
    order; `totals` holds the corpus-wide counts for those hashes. Unless `exact`, hashes are truncated to 32 bits,
    halving their shuffle size at the cost of a few collisions. Totals never undercount and stay consistent across blocks.

    With `by_length`, each block holds texts of similar length, so vectorized code is not held up by a single long
    text. Blocks stay small even if a `doc_id` or an entire row is heavily duplicated.
    """
    partitioned, n_blocks = _partition_into_blocks(texts, by_length)
    shuffle_dtype = np.uint64 if exact else np.uint32

    def build_requests(block: pa.Table) -> pa.Table:
        keys, counts = tally(block)
        shards, starts = np.unique((keys >> 32) * n_blocks >> 32, return_index=True)
        offsets = np.append(starts, len(keys))
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(shards)),
                "shard": shards.astype(np.int64),
                "keys": binary_array(keys.astype(shuffle_dtype), offsets),
                "counts": binary_array(counts.astype(np.uint32), offsets),
            }
        )

    def aggregate_shard(requests: pa.Table) -> pa.Table:
        keys, offsets = binary_parts(requests["keys"], shuffle_dtype)
        key_indices = pa.array(keys).dictionary_encode().indices.to_numpy()
        totals = np.bincount(
            key_indices, binary_parts(requests["counts"], np.uint32)[0]
        )
        packed = binary_array(
            np.minimum(totals, np.iinfo(shuffle_dtype).max).astype(shuffle_dtype)[
                key_indices
            ],
            offsets,
        )
        return requests.select(["block", "shard"]).append_column("totals", packed)

    def finalize_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        return finalize(
            block, binary_parts(responses.sort_by("shard")["totals"], shuffle_dtype)[0]
        )

    blocks = partitioned.groupBy("block")
    requests = blocks.applyInArrow(
        build_requests, "block long, shard long, keys binary, counts binary"
    )
    responses = requests.groupBy("shard").applyInArrow(
        aggregate_shard, "block long, shard long, totals binary"
    )
    return blocks.cogroup(responses.groupBy("block")).applyInArrow(
        finalize_block, schema
    )


def _partition_into_blocks(texts: DataFrame, by_length: bool) -> tuple[DataFrame, int]:
    """Return `texts` with a `block` column, and the block count. Length buckets get blocks in proportion to their bytes.

    Rows are partitioned by a hash of `doc_id`, or of the text if it is null. If duplicates of one key would overflow a
    block, rows are partitioned by position instead, and materialized so that retried tasks see the same assignment.
    """
    row_bytes = octet_length("text").cast("long") + _BYTES_PER_ROW
    bucket = log2(greatest(row_bytes, lit(8192)) if by_length else lit(1)).cast("int")
    partition_key = xxhash64("doc_id", when(col("doc_id").isNull(), col("text")))
    key_stats = texts.groupBy(bucket.alias("band"), partition_key).agg(
        *aliased_columns(total=F.sum(row_bytes), longest=F.max(row_bytes))
    )
    bucket_stats = (
        key_stats.groupBy("band")
        .agg(*aliased_columns(total="sum(total)", repeats="max(total - longest)"))
        .collect()
    )

    bucket_bytes = np.zeros(_BANDS, np.int64)
    for row in bucket_stats:
        bucket_bytes[row.band] = row.total
    block_bytes = min(
        BLOCK_BYTES,
        bucket_bytes.sum() // texts.sparkSession.sparkContext.defaultParallelism + 1,
    )
    offsets = offsets_of(-(-bucket_bytes // block_bytes))
    first_block, n_blocks = (
        get(nested_literal(values.tolist(), "array<long>"), bucket)
        for values in (offsets, np.diff(offsets))
    )
    if any(row.repeats > BLOCK_BYTES for row in bucket_stats):
        partitioned = materialise(
            texts.withColumn(
                "block",
                first_block + pmod(xxhash64(monotonically_increasing_id()), n_blocks),
            )
        )
    else:
        partitioned = texts.withColumn(
            "block", first_block + pmod(partition_key, n_blocks)
        )
    return partitioned, int(offsets[-1])
