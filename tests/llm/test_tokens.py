"""Test byte-level BPE against tiktoken, and sequence packing against the tokenizer and naive best-fit decreasing."""

import base64
import hashlib
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barflow.llm import queries
from barflow.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    decode_documents,
    encode_documents,
)
from barflow.llm.packing import assemble_sequences, pack_pieces, token_pieces
from barflow.llm.packing_plan import best_fit, plan_sequences
from barflow.llm.perfect_hash import PerfectHash
from barflow.llm.tokens import TokenCache, tokenizer_file
from tests.comparing import as_pandas, as_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, table

BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
EDGE_CASE_TEXTS_STRATEGY = st.lists(
    st.text("'''strevmldS  \n\t\x1c\x85\xa0 é中😀1²½.,!_́", max_size=24), max_size=6
)
deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=300
)


@pytest.fixture(scope="module")
def codec() -> ByteBpe:
    return ByteBpe.from_file(tokenizer_file(BPE_RANKS_FILE))


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    lines = map(
        bytes.split, Path(tokenizer_file(BPE_RANKS_FILE)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@deterministic_settings
@given(EDGE_CASE_TEXTS_STRATEGY)
def test_split_matches_regex_and_encode_matches_tiktoken(codec, library, texts):
    pieces, _ = codec.split(pa.array(texts, pa.string()))
    assert pieces.to_pylist() == [
        piece.encode() for text in texts for piece in regex.findall(SPLIT_PATTERN, text)
    ]
    assert codec.encode(pa.array(texts, pa.string()), TokenCache()).to_pylist() == list(
        map(library.encode_ordinary, texts)
    )


def test_edge_case_texts_round_trip(spark, codec, library):
    encoded_df = encode_documents(documents(spark, EDGE_CASE_TEXTS), codec)
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert dict(as_tuples(encoded_df)) == dict(
        enumerate(map(library.encode_ordinary, texts))
    )
    assert dict(as_tuples(decode_documents(encoded_df, codec))) == dict(
        enumerate(map(str.encode, texts))
    )
    assert (
        encode_documents(table(spark, [(None, "a"), (1, "a"), (1, "a")]), codec).count()
        == 3
    )
    assert encode_documents(documents(spark, []), codec).isEmpty()
    with pytest.raises(ValueError, match="not in the vocabulary"):
        codec.decode(pa.array([[10**6]]))


def test_sample_digests_match_tiktoken(spark, sample_dir, library):
    actual = as_pandas(queries.byte_bpe_round_trip(spark, sample_dir), "doc_id")
    for doc in pd.read_parquet(f"{sample_dir}/documents.parquet").itertuples():
        token_ids = library.encode_ordinary(doc.text)
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, token_ids)), doc.text)
        )
        assert actual.loc[doc.doc_id].tolist() == [len(token_ids), *digests]


@pytest.mark.parametrize("size", [1, 2, 3, 1_000])
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(size):
    keys = pa.array([b"key %d" % i for i in range(size)])
    lookup = PerfectHash.of(keys)
    assert sorted(lookup.key_in_slot) == lookup.find(keys).tolist() == list(range(size))
    assert lookup.find(pa.array([b"", b"key", b"key -1"])).tolist() == [-1] * 3


def test_token_cache_is_correct_and_bounded_and_retains_hot_keys():
    cache = TokenCache(max_bytes=600)
    encode_counts = Counter()
    long_word = "x" * 99

    def encode(cache_misses: list[str]) -> pa.Array:
        encode_counts.update(cache_misses)
        return pa.array([word[::-1].encode() for word in cache_misses], pa.binary())

    for start in range(0, 200, 5):
        words = [
            long_word,
            *map(str, range(start, start + 10)),
            *["fréquent"] * (start >= 20),
        ]
        assert cache.recall(pa.array(words), encode).to_pylist() == [
            word[::-1].encode() for word in words
        ]
        assert cache.nbytes <= 600
    assert (encode_counts["fréquent"], encode_counts[long_word]) == (1, 40)
    assert cache.recall(pa.array([], pa.string()), encode).to_pylist() == []


def count_best_fit_bins(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        if not any(space >= length for space in free_space):
            free_space.append(capacity)
        free_space[
            free_space.index(min(space for space in free_space if space >= length))
        ] -= length
    return len(free_space)


@deterministic_settings
@given(st.lists(st.integers(1, 40), max_size=80))
def test_packing_plan_covers_all_pieces_and_is_no_worse_than_best_fit(lengths):
    counts = np.bincount(lengths, minlength=41)
    plan = plan_sequences(counts)
    assert Counter(
        length for pattern, repeats in plan for length in pattern * repeats
    ) == Counter(lengths)
    assert all(sum(pattern) <= 40 for pattern, _ in plan)
    assert (
        sum(repeats for _, repeats in plan)
        <= sum(repeats for _, repeats in best_fit(counts))
        == count_best_fit_bins(lengths, 40)
    )


def test_exact_fit_packing_outperforms_best_fit_at_scale():
    counts = np.bincount([4, 3, 3], minlength=11) * 10**12
    assert plan_sequences(counts) == [((4, 3, 3), 10**12)]
    assert sum(repeats for _, repeats in best_fit(counts)) > 1.1 * 10**12


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_sequences_preserve_all_document_tokens(spark, vocabulary):
    rng = random.Random(1)
    path = tokenizer_file(vocabulary)
    capacity = 64
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(generate_prose(rng, rng.randrange(40), "bb") for _ in range(80)),
    ]
    packed_df = pack_pieces(
        token_pieces(documents(spark, texts), path, capacity), capacity
    )
    pieces = as_pandas(packed_df, ["doc_id", "piece"])
    sequences = as_pandas(assemble_sequences(packed_df), "sequence_id")
    assert sequences.index.tolist() == list(range(len(sequences)))
    assert sequences["ids"].map(len).max() == 4 * capacity
    assert sequences["ids"].map(len).sum() == 4 * pieces["length"].sum()
    assert len(sequences) <= count_best_fit_bins(pieces["length"].tolist(), capacity)

    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(texts):
        expected_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        doc_pieces = pieces.loc[doc_id]
        assert doc_pieces["start"].tolist() == list(
            range(0, len(expected_ids), capacity)
        )
        for piece in doc_pieces.itertuples():
            packed_ids = np.frombuffer(sequences["ids"][piece.sequence_id], "<u4")[
                piece.offset :
            ][: piece.length]
            assert (
                packed_ids.tolist()
                == expected_ids[piece.start : piece.start + capacity]
            )


def test_duplicate_and_null_id_rows_get_distinct_offsets(spark):
    manifest = queries.packing_manifest(
        table(spark, [(1, None), (1, None), (None, "")])
    )
    placements = as_tuples(manifest.select("sequence_id", "offset", "ids_crc32"))
    assert sorted(placements) == [
        (0, offset, zlib.crc32(bytes(4))) for offset in range(3)
    ]
    assert queries.packing_manifest(documents(spark, [])).isEmpty()
