import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skytally.llm.packing import (
    TOKEN_DTYPE,
    CachingTokenizer,
    assemble_sequences,
    best_two_fit,
    tokenize_into_pieces,
    pack_pieces,
)
from skytally.llm.queries import packed_pieces, read_table, resolve_tokenizer_path
from tests.llm.corpora import assert_columns_preserved, documents, with_clashing_columns
from tests.support import LARGE_SCALE_CONF, collect_sorted_rows, settings

PIECES_SCHEMA = "doc_id long, piece int, length long"


def reference_bin_packing(lengths, capacity):
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        items = []
        for length in list(remaining):
            if sum(items) + length <= capacity:
                items.append(length)
                remaining.remove(length)
        free_space = capacity - sum(items[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if items[-1] < sum(pair) <= free_space
        ]
        if len(items) > 1 and pairs:
            remaining = sorted([*remaining, items.pop()], reverse=True)
            for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                items.append(length)
                remaining.remove(length)
        bins.append(Counter(items))
    return bins


def pack_bins(lengths, capacity):
    counts = np.bincount(np.array(lengths, np.int64), minlength=capacity + 1)
    return [items for items, repeats in best_two_fit(counts) for _ in range(repeats)]


def assert_no_gaps(pieces, capacity):
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for placements in sequences.values():
        offsets, lengths = zip(*sorted(placements))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


def test_swapping_smallest_item_for_pair_saves_a_bin():
    assert pack_bins([5, 4, 4, 3, 2, 2], 10) == [{5: 1, 3: 1, 2: 1}, {4: 2, 2: 1}]


@trials(max_examples=300, deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(1, 23), st.integers(1, 9)), max_size=8))
def test_histogram_packing_matches_reference(length_counts):
    lengths = [length for length, count in length_counts for _ in range(count)]
    assert pack_bins(lengths, 23) == reference_bin_packing(lengths, 23)


def test_packing_plan_stays_small_for_billions_of_pieces():
    counts = np.r_[0, np.random.default_rng(0).integers(10**9, size=256)]
    assert len(list(best_two_fit(counts))) < 1000


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize(
    "ending", ["", " e.g., so... a.b,c 'd.", " ~ a~ ~b", " 長い言葉" * 2 + "長" * 99]
)
def test_word_cache_does_not_change_token_ids(name, ending):
    text = (
        " It's\x0bΟΔΟΣ  é ́x\xa0y\x1cz 12,5 <|endoftext|>日本語\r\n\n it's 's 😀"
        + ending
    )
    expected = (
        Tokenizer.from_file(resolve_tokenizer_path(name))
        .encode(text, add_special_tokens=False)
        .ids
    )
    tokenizer = CachingTokenizer(resolve_tokenizer_path(name))
    assert [ids.tolist() for ids in tokenizer.encode([b""])] == [[]]
    tokenizer.encode([b"it's known already"])
    for _ in range(2):
        assert [
            ids.tolist() for ids in tokenizer.encode([b"", text.encode(), b""])
        ] == [[], expected, []]


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "a " * 15),
        (5, "b c " * 999),
    ]
    pieces_df = tokenize_into_pieces(
        with_clashing_columns(documents(spark, rows), "ids"),
        path,
        end_id=1,
        capacity=16,
    )
    packed_df = pack_pieces(with_clashing_columns(pieces_df, "offset"), 16)
    packed_rows = packed_df.collect()
    assert_no_gaps(packed_rows, 16)
    assert_columns_preserved(packed_rows)

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_DTYPE)
        for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (row.doc_id, row.start, *sequences[row.sequence_id][row.offset :][: row.length])
        for row in packed_rows
    ]
    tokenizer = Tokenizer.from_file(path)
    encoded_docs = [
        (doc_id, [*tokenizer.encode(text or "").ids, 1]) for doc_id, text in rows
    ]
    expected = [
        (doc_id, start, *ids[start : start + 16])
        for doc_id, ids in encoded_docs
        for start in range(0, len(ids), 16)
    ]
    assert Counter(actual) == Counter(expected)


def test_skewed_lengths_pack_identically_regardless_of_query_plan(spark):
    pieces_df = spark.createDataFrame(
        [(n, 0, 7 if n % 2 else n % 50 + 1) for n in range(3000)], PIECES_SCHEMA
    )
    packed_df = pack_pieces(pieces_df, 64)
    assert_no_gaps(packed_df.collect(), 64)
    with settings(spark, LARGE_SCALE_CONF):
        assert collect_sorted_rows(
            pack_pieces(pieces_df.repartition(5), 64)
        ) == collect_sorted_rows(packed_df)


def test_empty_input_and_invalid_piece_lengths(spark):
    assert pack_pieces(spark.createDataFrame([], PIECES_SCHEMA), 8).collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, 9), (2, 0, 0), (3, 0, None), (4, 0, 8)], PIECES_SCHEMA
            ),
            8,
        )


def test_corpus_packs_within_one_sequence_of_lower_bound(spark, small_archive):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    docs = read_table(spark, small_archive, "documents").collect()
    token_ids = {
        row.doc_id: np.array([*tokenizer.encode(row.text).ids, 1], "<u4")
        for row in docs
    }
    pieces = packed_pieces(spark, small_archive).collect()
    assert all(
        row.ids_crc32 == zlib.crc32(token_ids[row.doc_id][row.start :][: row.length])
        for row in pieces
    )
    assert sum(row.length for row in pieces) == (
        total_tokens := sum(map(len, token_ids.values()))
    )
    assert assert_no_gaps(pieces, 4096) <= math.ceil(total_tokens / 4096) + 1
