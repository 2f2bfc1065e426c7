"""An exact Jaccard self-join on word shingles: the grouped prefix join (Bouros, Ge and Mamoulis, 2012).

1. Shingles are sorted by corpus-wide document frequency, rarest first. Two sets can only be similar if their short
   prefixes share a shingle, and common passages rarely appear in a prefix.
2. Shingles unique to one document are counted but not stored. If they fill the prefix, the document is pruned.
3. Documents with the same size and prefix are grouped, and only groups are indexed.
4. Group pairs are filtered by prefix, size and position, then expanded into their members, which are verified.

Identical sets are verified once, and near-duplicates are handled as clusters (see `teams`). Shingles are compared by
64-bit hashes.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    first,
    max_by,
    struct,
    xxhash64,
)

from barflow.llm.arrays import (
    hash_rows,
    hash_strings,
    hash_windows,
    list_array,
    list_parts,
    offsets_of,
    find_sorted_indices,
    ranges,
    row_numbers,
    row_sums,
    to_numpy,
)
from barflow.llm.corpus_counts import with_corpus_counts
from barflow.llm.staging import materialise
from barflow.llm.teams import CLOSE_KIND, find_colliding_clusters, link_clusters
from barflow.llm.text import Words, text_chunks, whole_text

# Kinds of cluster that are not close to their anchor. Remote sets have too many unique shingles to match each other.
_OPEN, _REMOTE = 1, 2
_SET_KEY_COLUMNS = ["size", "digest", "shared_digest"]
_SIGNATURE_SCHEMA = "doc_id long, size long, digest long, shared_digest long, prefix_size int, shared array<long>"
_SHINGLES_PER_PRODUCT = 2048
# Tokenizing and hashing need many times the text's size in memory, so each block is hashed in chunks of this size.
_HASHED_BYTES = 1 << 20


def jaccard_join(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, *, count_links: bool = True
) -> DataFrame:
    """Cluster similar documents and return one row for each: doc_id, `n_shingles`, `component_id` and `n_links`.

    A document's set contains the distinct `width`-word shingles of its full text, with A-Z lower-cased; a shorter text
    is one shingle. Two documents are linked if their Jaccard similarity is at least `threshold`, compared using integer
    arithmetic. `component_id` is the smallest doc_id in the connected component. A null or blank text has an empty set
    and no links. Rows are deduplicated by doc_id, choosing the text by hash. A row with a null id has no links and a
    null component.

    Counting links requires comparing near-duplicates pairwise unless they are very close to the same anchor. If
    `count_links` is false, a link to the anchor is sufficient and `n_links` is omitted.
    """
    return _join(
        _deduplicate_by_id(docs.select("doc_id", "text")), width, threshold, count_links
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest doc_id in each connected component, preserving all columns.

    For a duplicate doc_id, the row whose text was compared is kept. Rows with a null id have no links and are all kept.
    """
    docs = _deduplicate_by_id(docs)
    duplicates = _join(docs, width, threshold, count_links=False).where(
        "doc_id <> component_id"
    )
    return _exclude_ids(docs, materialise(duplicates.select("doc_id")))


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per non-null doc_id. Only duplicates are aggregated, with a map-side reduce before the shuffle."""
    id_counts = docs.select("doc_id").dropna().groupBy("doc_id").count()
    duplicate_ids = materialise(id_counts.where("count > 1").select("doc_id"))
    if duplicate_ids.isEmpty():
        return docs
    duplicates = docs.select("doc_id", struct("*").alias("row")).join(
        duplicate_ids, "doc_id", "left_semi"
    )
    deduplicated = duplicates.groupBy("doc_id").agg(
        max_by("row", xxhash64(whole_text("row.text"))).alias("row")
    )
    return _exclude_ids(docs, duplicate_ids).union(
        materialise(deduplicated.select("row.*"))
    )


def _exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join against the materialised `ids`. Spark broadcasts them if their files are small, or else shuffles."""
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")


def _join(
    docs: DataFrame, width: int, threshold: float, count_links: bool
) -> DataFrame:
    """Run `jaccard_join` on rows that are already deduplicated by doc_id."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and the threshold above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(col("doc_id").cast("long"), whole_text())
    count_fn = partial(_document_frequencies, width)
    signature_fn = partial(_signatures, width, min_similarity)
    signatures = materialise(
        with_corpus_counts(
            texts, count_fn, signature_fn, _SIGNATURE_SCHEMA, exact=False
        )
    )

    candidates = signatures.where("prefix_size > 0")
    sets = _distinct_sets(candidates, min_similarity)
    # Jaccard distance is a metric, so sets within half the allowed distance of the same anchor all match each other.
    assignments = _assign_clusters(
        sets, closeness=(1 + min_similarity) / 2 if count_links else min_similarity
    )
    components = link_clusters(
        assignments.select("id", "team", "copies", "values", *_SET_KEY_COLUMNS),
        sets.select("id", "size", "reach", "group", "prefix", "shared"),
        _candidate_cluster_pairs(assignments),
        partial(_verify_groups, min_similarity),
    )

    matched = candidates.join(components, _SET_KEY_COLUMNS).select(
        "doc_id", "size", "component_id", "n_links"
    )
    pruned = signatures.where("prefix_size = 0").selectExpr(
        "doc_id", "size", "doc_id AS component_id", "0L AS n_links"
    )
    result = matched.union(pruned).withColumnRenamed("size", "n_shingles")
    return result if count_links else result.drop("n_links")


def _shingle_sets(
    width: int, block: pa.Table
) -> tuple[pa.ChunkedArray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's doc ids, its sorted distinct shingles, and each document's shingle indices with offsets."""
    chunks = text_chunks(block.to_batches(), _HASHED_BYTES)
    hashes, counts = map(
        np.concatenate,
        zip(*(_shingles(width, chunk["text"]) for chunk in chunks), strict=True),
    )
    shingles, pairs = np.unique(hashes, return_inverse=True)
    pairs |= np.repeat(np.arange(len(block)) << 32, counts)
    pairs.sort()
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return (
        block["doc_id"],
        shingles,
        pairs & 0xFFFFFFFF,
        np.searchsorted(pairs, np.arange(len(block) + 1) << 32),
    )


def _shingles(width: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle hashes of all texts and the shingle count per text."""
    words = Words.of(pc.ascii_lower(texts))
    # Zero-pad each text so that one with fewer than `width` words still yields a shingle.
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(texts))
    padded = np.zeros(len(words.codes) + (width - 1) * len(texts), np.uint64)
    padded[ranges(starts, words.counts)] = hash_strings(words.distinct)[words.codes]
    shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return hash_windows(padded, width)[ranges(starts, shingle_counts)], shingle_counts


def _document_frequencies(width: int, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    _, shingles, shingle_indices, _ = _shingle_sets(width, block)
    return shingles, np.bincount(shingle_indices)


def _signatures(
    width: int, least: Fraction, block: pa.Table, frequencies: np.ndarray
) -> pa.Table:
    """Return each set's size and, if it can have a match, the shingles it shares with other sets, rarest first.

    Unique shingles come first in the prefix; `prefix_size` is the number of shared shingles that fill the rest of it.
    """
    doc_ids, shingles, shingle_indices, offsets = _shingle_sets(width, block)
    sizes = np.diff(offsets)
    doc_indices = row_numbers(offsets)
    is_shared = frequencies[shingle_indices] > 1
    min_overlap = -(-sizes * least.numerator // least.denominator)
    prefix_sizes = np.maximum(row_sums(is_shared, offsets) - min_overlap + 1, 0)
    prefix_sizes *= (sizes > 0) & to_numpy(doc_ids.is_valid())

    keep_mask = is_shared & (prefix_sizes > 0)[doc_indices]
    order = np.lexsort(
        (frequencies[shingle_indices[keep_mask]], doc_indices[keep_mask])
    )
    shared = shingles[shingle_indices[keep_mask][order]]
    shared_offsets = offsets_of(row_sums(keep_mask, offsets))
    return pa.table(
        {
            "doc_id": doc_ids,
            "size": sizes,
            "digest": row_sums(shingles[shingle_indices], offsets).view(np.int64),
            "shared_digest": hash_rows(shared, shared_offsets).view(np.int64),
            "prefix_size": prefix_sizes.astype(np.int32),
            "shared": list_array(shared.view(np.int64), shared_offsets),
        }
    )


def _distinct_sets(candidates: DataFrame, least: Fraction) -> DataFrame:
    """Deduplicate sets and add `group` and `reach`, the largest set size that their shared shingles could match."""
    sets = candidates.groupBy(*_SET_KEY_COLUMNS, "prefix_size").agg(
        F.min("doc_id").alias("id"),
        count("*").alias("copies"),
        first("shared").alias("shared"),
    )
    return materialise(
        sets.selectExpr(
            "*",
            "slice(shared, 1, prefix_size) AS prefix",
            "xxhash64(size, slice(shared, 1, prefix_size)) AS group",
            f"size(shared) * {least.numerator + least.denominator}L div {least.numerator} - size AS reach",
        )
    )


def _assign_clusters(sets: DataFrame, closeness: Fraction) -> DataFrame:
    """Anchor each group to the most central set that shares a prefix shingle, and verify its members against it.

    A central set has few unique shingles and many exact duplicates, as is typical of a cluster's original document.
    """
    rank = expr("struct(size - size(shared) AS own, -copies AS fewer_copies, id)")
    groups = sets.groupBy("group", "prefix").agg(F.min(rank).alias("leader"))
    postings = groups.select("group", "leader", explode("prefix").alias("key"))
    best_by_key = materialise(
        postings.groupBy("key").agg(F.min("leader").alias("best"))
    )
    anchors = materialise(
        postings.join(best_by_key, "key")
        .groupBy("group")
        .agg(F.min("best")["id"].alias("anchor"))
    )

    anchor_sets = sets.selectExpr(
        "id AS anchor", "size AS anchor_size", "shared AS anchor_shared"
    )
    overlap = "size(array_intersect(shared, anchor_shared))"
    numerator, denominator = closeness.as_integer_ratio()
    is_close = (
        f"{overlap} * {numerator + denominator}L >= {numerator} * (size + anchor_size)"
    )
    kind = f"CASE WHEN id = anchor OR {is_close} THEN {CLOSE_KIND} WHEN reach >= size THEN {_OPEN} ELSE {_REMOTE} END"
    members = sets.join(anchors, "group").join(anchor_sets, "anchor")
    columns = ("id", "copies", "reach", "prefix", *_SET_KEY_COLUMNS)
    return materialise(
        members.selectExpr(
            *columns,
            "size(shared) AS values",
            f"struct(anchor, {kind} AS kind) AS team",
        )
    )


def _candidate_cluster_pairs(assignments: DataFrame) -> DataFrame:
    """Return pairs of clusters whose groups share a prefix shingle and pass the size filter."""
    postings = assignments.select(
        "team", "size", "reach", explode("prefix").alias("key")
    )
    postings = postings.groupBy("key", "team").agg(
        F.min("size").alias("size"), F.max("reach").alias("reach")
    )
    join_condition = f"a.reach >= b.size AND b.reach >= a.size AND least(a.team.kind, b.team.kind) <> {_REMOTE}"
    return find_colliding_clusters(postings, join_condition)


def _verify_groups(
    least: Fraction, left: pa.RecordBatch, right: pa.RecordBatch
) -> np.ndarray:
    """Return the link matrix for two batches of sets: filter group pairs, then expand and verify their members."""
    (left_groups, left_group_indices), (right_groups, right_group_indices) = _groups(
        left
    ), _groups(right)
    is_candidate = (
        _intersection_sizes(left_groups["prefix"], right_groups["prefix"]) > 0
    )
    is_candidate &= np.greater_equal.outer(
        left_groups["reach"].to_numpy(), right_groups["size"].to_numpy()
    )
    is_candidate &= np.less_equal.outer(
        left_groups["size"].to_numpy(), right_groups["reach"].to_numpy()
    )

    is_linked = is_candidate[np.ix_(left_group_indices, right_group_indices)]
    rows = np.flatnonzero(is_linked.any(1))
    columns = np.flatnonzero(is_linked.any(0))
    intersection = _intersection_sizes(
        left["shared"].take(rows), right["shared"].take(columns)
    )
    union = (
        np.add.outer(left["size"].to_numpy()[rows], right["size"].to_numpy()[columns])
        - intersection
    )
    is_linked[np.ix_(rows, columns)] &= (
        intersection * least.denominator >= union * least.numerator
    )
    return is_linked


def _groups(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return one row per group in the batch and the group index of each member."""
    _, first_indices, group_indices = np.unique(
        batch["group"].to_numpy(), return_index=True, return_inverse=True
    )
    return batch.select(["size", "reach", "prefix"]).take(first_indices), group_indices


def _intersection_sizes(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Compute the pairwise intersection sizes of two list arrays by multiplying slices of their incidence matrices."""
    sides = list_parts(left), list_parts(right)
    common = np.intersect1d(sides[0][0], sides[1][0])
    coords = [
        (row_numbers(offsets), find_sorted_indices(common, values), len(offsets) - 1)
        for values, offsets in sides
    ]

    def build_incidence(
        start: int, rows: np.ndarray, columns: np.ndarray, n_rows: int
    ) -> np.ndarray:
        matrix = np.zeros(
            (n_rows, min(_SHINGLES_PER_PRODUCT, len(common) - start)), np.float32
        )
        in_slice = (columns >= start) & (columns < start + _SHINGLES_PER_PRODUCT)
        matrix[rows[in_slice], columns[in_slice] - start] = 1
        return matrix

    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _SHINGLES_PER_PRODUCT):
        overlaps += (
            build_incidence(start, *coords[0]) @ build_incidence(start, *coords[1]).T
        ).astype(np.int64)
    return overlaps
