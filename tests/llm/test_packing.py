"""Tests for tokenization and sequence packing, checked against the reference tokenizer and brute-force search."""

from __future__ import annotations

import math
import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coplay.llm import queries
from coplay.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_pieces,
    plan_sequences,
)
from coplay.llm.tokens import DEFAULT_TOKENIZER, TokenEncoder, tokenize_and_split
from coplay.operators.relational import create_local_dataframe
from tests.llm.support import (
    make_documents_df,
    assign_doc_ids,
    prose,
    write_source_tables,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, rows

PIECES_SCHEMA = "doc_id long, piece int, length long"


def read_tokenizer_definition(name: str = DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def get_sequence_lengths(packed) -> list[int]:
    """Return the token count of each sequence, asserting that sequence IDs and offsets are contiguous."""
    pieces_by_sequence = defaultdict(list)
    for sequence_id, offset, length in rows(packed, "sequence_id", "offset", "length"):
        pieces_by_sequence[sequence_id].append((offset, length))
    assert list(pieces_by_sequence) == list(range(len(pieces_by_sequence)))
    for pieces in pieces_by_sequence.values():
        offsets, lengths = zip(*pieces, strict=True)
        assert offsets == (0, *accumulate(lengths[:-1]))
    return [sum(pieces[-1]) for pieces in pieces_by_sequence.values()]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name):
    encoder = TokenEncoder(read_tokenizer_definition(name))
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    edge_cases = st.sampled_from(
        [*" \n\t\x0b\x1c\x85\xa0'sSΣİ1.́", "'ll", "<|endoftext|>"]
    )
    plain_words = st.from_regex(r" [A-Za-zª-ɏ]{1,8}[.,;:!?]{0,2} ", fullmatch=True)

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(edge_cases | plain_words | st.text(max_size=3)).map("".join),
            max_size=3,
        )
    )
    def assert_matches_tokenizer(texts):
        expected = [
            pack_token_ids(tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts
        ]
        assert encoder.encode(pa.array(texts, pa.string())) == expected

    assert_matches_tokenizer()


def test_packs_every_token_once_into_minimum_number_of_sequences(spark, tmp_path):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    boundary_texts = ["a " * 2047, "a " * 2048, "a " * 4095]
    records = with_edge_case_rows(
        assign_doc_ids(
            [*(prose(seed, 5 + 7 * seed) for seed in range(120)), *boundary_texts]
        )
    )
    expected = []
    for doc_id, text in records:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            piece_ids = ids[start : start + 2048]
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    len(piece_ids),
                    zlib.crc32(pack_token_ids(piece_ids)),
                )
            )
    source_dir = write_source_tables(
        tmp_path, documents=make_documents_df(spark, records, clashing=True)
    )
    packed = queries.packed_pieces(spark, source_dir).toArrow()
    assert_same_rows(
        packed.select(["doc_id", "piece", "start", "length", "ids_crc32"]), expected
    )
    sequence_lengths = get_sequence_lengths(packed)
    assert max(sequence_lengths) == 2048 and len(sequence_lengths) == math.ceil(
        sum(sequence_lengths) / 2048
    )


def test_assembled_sequences_round_trip_document_tokens(spark):
    texts = dict(enumerate(prose(seed, 3 + seed) for seed in range(12)))
    packed_df = pack_pieces(
        tokenize_and_split(make_documents_df(spark, texts.items()), 100, end_id=7), 100
    )
    encoded = TokenEncoder(read_tokenizer_definition()).encode(
        pa.array(list(texts.values()))
    )
    recovered = {}
    for sequence in assemble_sequences(packed_df).collect():
        ends = [*sequence.offsets[1:], sequence.n_tokens]
        for doc_id, start, end in zip(
            sequence.doc_ids, sequence.offsets, ends, strict=True
        ):
            recovered[doc_id] = sequence.ids[4 * start : 4 * end]
    assert recovered == {
        doc_id: ids + pack_token_ids([7]) for doc_id, ids in enumerate(encoded)
    }


@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
def test_subset_sum_maximizes_total_within_capacity(lengths, capacity):
    selected = solve_subset_sum(Counter(lengths), capacity)
    subset_sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    assert Counter(selected) <= Counter(lengths) and sum(selected) == max(
        total for total in subset_sums if total <= capacity
    )


def test_plan_uses_fewer_sequences_than_first_fit_decreasing():
    # First-fit decreasing packs 5 + 4 together and needs a third sequence.
    assert list(plan_sequences({5: 1, 4: 1, 3: 3, 2: 1}, 10)) == [
        ({5: 1, 3: 1, 2: 1}, 1),
        ({4: 1, 3: 2}, 1),
    ]


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    rng = random.Random(1)
    histogram = {
        length: int(1e7 * rng.random() * math.exp(-length / 700)) + 1
        for length in range(1, 2049)
    }
    plan = list(plan_sequences(histogram, 2048))
    packed_counts = Counter()
    for combination, n_sequences in plan:
        packed_counts.update(
            {length: count * n_sequences for length, count in combination.items()}
        )
    assert packed_counts == histogram and len(plan) < 10_000
    assert (
        sum(n_sequences for _, n_sequences in plan)
        < 1.0001 * sum(k * n for k, n in histogram.items()) / 2048
    )


def test_duplicate_rows_get_distinct_positions_and_extra_columns_pass_through(spark):
    pieces_df = create_local_dataframe(
        spark,
        [(1, 0, 3, "kept", "replaced")] * 1000,
        f"{PIECES_SCHEMA}, rank string, Offset string",
    )
    packed_df = pack_pieces(pieces_df, 10)
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "length",
        "rank",
        "sequence_id",
        "offset",
    ]
    assert get_sequence_lengths(packed_df) == [9] * 333 + [3]


def test_rejects_piece_exceeding_sequence_length(spark):
    with pytest.raises(ValueError, match="length from 1 to 10"):
        pack_pieces(create_local_dataframe(spark, [(1, 0, 11)], PIECES_SCHEMA), 10)
