import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chartwright.llm import packing, queries
from chartwright.llm.segments import MULTIBYTE_SPACES, vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TOKENIZER_PATH,
    make_documents,
    random_text,
    read_texts,
    with_conflicting_columns,
)
from tests.support import make_dataframe, collect_sorted_rows


def tokenize_texts(texts, path=TOKENIZER_PATH):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def pack_sequentially(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    bins = []
    while large_lengths:
        bins.append([large_lengths.pop()])
        if candidates := [
            length for length in large_lengths if length + bins[-1][0] <= capacity
        ]:
            large_lengths.remove(candidates[-1])
            bins[-1].append(candidates[-1])
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if not any(sum(bin_lengths) + length <= capacity for bin_lengths in bins):
            bins.append([])
        max(
            (
                bin_lengths
                for bin_lengths in bins
                if sum(bin_lengths) + length <= capacity
            ),
            key=sum,
        ).append(length)
    return bins


def assemble_sequences(pieces, capacity):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        *offsets, total = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets and total <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


@settings(deadline=None, max_examples=500)
@given(
    st.integers(1, 30).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=80)
        )
    )
)
def test_histogram_plan_matches_sequential_packing(case):
    capacity, lengths = case
    sequence_lengths, length_by_rank = Counter(), {}
    for run in packing.plan_runs(Counter(lengths), capacity):
        for i in range(run.pieces):
            sequence_id = run.first_sequence + i // run.each
            assert (
                run.offset + i % run.each * run.length == sequence_lengths[sequence_id]
            )
            sequence_lengths[sequence_id] += run.length
            length_by_rank[run.first_rank + i] = run.length
    assert sorted(length_by_rank.items()) == list(enumerate(sorted(lengths)))
    assert sorted(sequence_lengths.values()) == sorted(
        map(sum, pack_sequentially(lengths, capacity))
    )


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(
            packing.plan_runs(
                {length: 10**11 // (length + 7) for length in range(1, 1025)}, 1024
            )
        )
        < 10_000
    )


@pytest.mark.parametrize("file_name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_reconstruct_token_ids_of_edge_case_and_long_texts(spark, file_name):
    whitespace_texts = [
        f"a{chr(code)} \n{chr(code)}\n\nb{chr(code)}  c"
        for code in [*MULTIBYTE_SPACES, 0x1C, 0x180E, 0x200B, 0xFEFF]
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *whitespace_texts,
        "a" + " a" * 14,
        "a" + " a" * 15,
        random_text(1, 20_000),
    ]
    path = vocabulary_path(file_name)
    pieces_df = packing.pack_documents(
        with_conflicting_columns(make_documents(spark, texts), "pieces", "length"),
        path,
        16,
        end_id=2,
    )
    rows = sorted(pieces_df.collect())
    token_ids_by_doc = defaultdict(list)
    for row in rows:
        assert (row.start, 4 * row.length) == (
            len(token_ids_by_doc[row.doc_id]),
            len(row.ids),
        )
        assert row.length == 16 or row.piece == 0
        token_ids_by_doc[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert list(token_ids_by_doc.values()) == tokenize_texts(texts, path)

    expected = [
        (sequence_id, b"".join(row.ids for row in sequence))
        for sequence_id, sequence in assemble_sequences(rows, 16).items()
    ]
    assert collect_sorted_rows(
        packing.assemble_sequences(pieces_df), "sequence_id", "ids"
    ) == sorted(expected)


def test_packs_duplicate_rows_and_leaves_invalid_lengths_unassigned(spark):
    rows = (
        [(1, 0, 3)] * 5 + [(None, None, 1)] * 3 + [(2, 0, None), (3, 0, 0), (4, 0, 11)]
    )
    pieces_df = with_conflicting_columns(
        make_dataframe(spark, "doc_id long, piece int, length long", rows),
        "row",
        "rank",
        "place",
        "offset",
    )
    packed_df = packing.pack(pieces_df, capacity=10)
    assert collect_sorted_rows(
        packed_df.filter("sequence_id IS NULL"), "doc_id", "offset"
    ) == [(2, None), (3, None), (4, None)]
    assert sorted(
        map(
            len,
            assemble_sequences(
                packed_df.dropna(subset="offset").collect(), 10
            ).values(),
        )
    ) == [4, 4]
    assert set(collect_sorted_rows(packed_df, "row", "rank", "place")) == {
        ("mine",) * 3
    }


def test_sample_documents_pack_with_minimal_unused_capacity(spark, data_dir):
    pieces = queries.pack_sequences(spark, data_dir).collect()
    token_ids = tokenize_texts(read_texts(spark, data_dir))
    for piece in pieces:
        expected_ids = np.array(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert piece.ids_crc32 == zlib.crc32(expected_ids.tobytes())
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids))
    sequences = assemble_sequences(pieces, 1024)
    assert len(sequences) == len(
        pack_sequentially([piece.length for piece in pieces], 1024)
    )
    assert len(sequences) < 1.01 * sum(map(len, token_ids)) / 1024
