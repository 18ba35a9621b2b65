import zlib
from collections import Counter
from itertools import combinations, groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadtoll.llm import jobs, sequences
from roadtoll.llm.encoders import load_byte_tokenizer
from roadtoll.llm.sequences import (
    Packing,
    SentenceEnds,
    assemble_sequences,
    choose_optimal_cuts,
    pack_sequences,
    find_candidate_cuts,
)
from roadtoll.operators.small_tables import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_rows,
    make_text_df,
    with_conflicting_columns,
)
from tests.llm.tokenizing import encode_byte_ids, byte_library


@pytest.fixture(scope="module")
def tokenizer(spark):
    return load_byte_tokenizer(spark)


def collect_sorted_pieces(pieces_df) -> list:
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


def get_sequence_lengths(pieces: list) -> list[int]:
    """Return each sequence's token count, asserting its pieces are contiguous from offset 0."""
    lengths = []
    for _, sequence_pieces in groupby(pieces, lambda piece: piece.sequence_id):
        lengths.append(0)
        for piece in sequence_pieces:
            assert piece.offset == lengths[-1] and piece.length > 0
            lengths[-1] += piece.length
    return lengths


def group_by_document(pieces: list) -> list[list]:
    """Group pieces by document, asserting they cover each document completely and in order."""
    documents = []
    for piece in pieces:
        if piece.start == 0:
            documents.append([])
        assert piece.start == sum(previous.length for previous in documents[-1])
        documents[-1].append(piece)
    for doc_pieces in documents:
        assert {(p.doc_id, p.doc_tokens) for p in doc_pieces} == {
            (doc_pieces[0].doc_id, doc_pieces[-1].start + doc_pieces[-1].length)
        }
    return documents


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(1, 6), st.integers(0, 12)), min_size=1, max_size=10)
)
def test_chosen_cuts_minimize_cost(steps):
    positions = [0, *np.cumsum([gap for gap, _ in steps]).tolist()]
    penalties = dict(
        zip(positions, [0, *(penalty for _, penalty in steps)], strict=True)
    )

    def compute_cost(cuts) -> float:
        return sum(
            8 - (b - a) + penalties[b] if b - a <= 8 else np.inf
            for a, b in pairwise(cuts)
        )

    candidates = (
        inner
        for n in range(len(positions))
        for inner in combinations(positions[1:-1], n)
    )
    cuts = choose_optimal_cuts(positions, list(penalties.values()), max_tokens=8)
    assert (cuts[0], cuts[-1]) == (0, positions[-1])
    assert compute_cost(cuts) == min(
        compute_cost([0, *inner, positions[-1]]) for inner in candidates
    )


def test_cost_ties_prefer_filling_the_earlier_sequence():
    assert choose_optimal_cuts([0, 3, 4, 5, 7], [0] * 5, max_tokens=5) == [0, 5, 7]


def test_cut_penalty_is_zero_at_document_boundaries_and_highest_mid_sentence():
    config = Packing(sentence_penalty=2, truncation_penalty=9, long_sentence=4)
    positions, penalties = find_candidate_cuts(
        np.array([2, 3, 7]), np.array([3, 14]), config
    )
    assert positions.tolist() == [0, 2, 3, 7, 11, 15, 17]
    assert penalties.tolist() == [0, 2, 0, 2, 9, 9, 0]


def test_sentences_end_at_newline_or_terminal_punctuation_before_space(tokenizer):
    sentences = ["Pi is 3.14 at a.example.", ' "Is it?"', " Yes\n", "It is."]
    ids = encode_byte_ids("".join(sentences))
    ends = SentenceEnds.of(tokenizer.encoder()).find(np.array(ids))
    assert [
        byte_library().decode(ids[a:b]) for a, b in pairwise([0, *ends, len(ids)])
    ] == sentences


@pytest.mark.parametrize(("penalty", "lengths"), [(1, [9, 10]), (100, [7, 5, 7])])
def test_sentence_penalty_trades_off_splitting_against_padding(
    spark, tokenizer, penalty, lengths
):
    docs_df = make_text_df(spark, enumerate(["a. b. c.", "d. e.", "f. g. h."]))
    config = Packing(max_tokens=10, sentence_penalty=penalty)
    assert (
        get_sequence_lengths(
            collect_sorted_pieces(pack_sequences(docs_df, tokenizer, packing=config))
        )
        == lengths
    )


def test_job_packs_every_token_once_in_order_with_little_padding(spark, corpus_dir):
    pieces = collect_sorted_pieces(jobs.pack_documents(spark, corpus_dir))
    lengths = get_sequence_lengths(pieces)
    assert max(lengths) <= 2048 and sum(lengths) > 0.98 * 2048 * len(lengths)

    rows = read_rows(corpus_dir, "documents", "doc_id", "text")
    unmatched_docs = [
        (doc_id, np.array([*encode_byte_ids(text), 1], "<u4")) for doc_id, text in rows
    ]
    unmatched_docs.sort(key=lambda row: (row[0] is not None, row[0] or 0))
    for doc_pieces in group_by_document(pieces):
        assert doc_pieces[0].doc_id == unmatched_docs[0][0]
        matching_indices = (
            index
            for index, (doc_id, ids) in enumerate(unmatched_docs)
            if (doc_id, len(ids)) == (doc_pieces[0].doc_id, doc_pieces[0].doc_tokens)
            and all(
                zlib.crc32(ids[p.start : p.start + p.length]) == p.ids_crc32
                for p in doc_pieces
            )
        )
        del unmatched_docs[next(matching_indices)]
    assert not unmatched_docs


@pytest.mark.parametrize("max_stretches", [3, 1000])
def test_chunked_packing_is_lossless_and_independent_of_partitioning(
    spark, tokenizer, as_if_large, configure, monkeypatch, max_stretches
):
    monkeypatch.setattr(sequences, "STRETCH_BYTES", 5000)
    monkeypatch.setattr(sequences, "BLOCK_TOKENS", 1500)
    monkeypatch.setattr(sequences, "MAX_STRETCHES", max_stretches)
    rows = [(f"id{n % 150:03}", generate_text(n, n % 90)) for n in range(200)] + [
        (None, "x")
    ] * 2
    docs_df = create_literal_df(spark, rows, "doc_id string, text string")
    config = Packing(max_tokens=100, separator_id=60_000)
    pieces = collect_sorted_pieces(pack_sequences(docs_df, tokenizer, packing=config))

    assert 3 <= len({piece.sequence_id >> 32 for piece in pieces}) <= max_stretches + 1
    assert max(get_sequence_lengths(pieces)) <= 100
    actual = [
        (doc[0].doc_id, *(n for p in doc for n in p.token_ids))
        for doc in group_by_document(pieces)
    ]
    assert Counter(actual) == Counter(
        (doc_id, *encode_byte_ids(text), 60_000) for doc_id, text in rows
    )
    assert [row[0] for row in actual] == [
        None,
        None,
        *sorted(row[0] for row in rows[:200]),
    ]

    configure("spark.sql.shuffle.partitions", "3")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    assert (
        collect_sorted_pieces(
            pack_sequences(docs_df.repartition(5), tokenizer, packing=config)
        )
        == pieces
    )


def test_ignores_extra_columns_and_supports_single_token_sequences(spark, tokenizer):
    rows = EDGE_CASE_TEXTS[:7]
    docs_df = with_conflicting_columns(
        make_text_df(spark, rows), "stretch", "hash", "start", "offset"
    )
    pieces = collect_sorted_pieces(
        pack_sequences(docs_df, tokenizer, packing=Packing(max_tokens=1))
    )
    assert [p.token_ids for p in pieces] == [
        [n] for _, text in rows for n in (*encode_byte_ids(text), 1)
    ]


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark, tokenizer):
    config = Packing(max_tokens=6)
    docs_df = make_text_df(spark, [(1, "a b"), (2, None), (3, "c d e f")])
    pieces_df = pack_sequences(docs_df, tokenizer, packing=config)
    sequences_df = assemble_sequences(pieces_df, pad_id=0, packing=config)
    assert [row[1:] for row in sorted(sequences_df.collect())] == [
        ([*encode_byte_ids("a b"), 1, 1], 0, [1, 2], [0, 3]),
        ([*encode_byte_ids("c d e f"), 1, 0], 1, [3], [0]),
    ]


@pytest.mark.parametrize("name", ["max_tokens", "separator_id", "sentence_penalty"])
def test_packing_config_rejects_negative_values(name):
    with pytest.raises(ValueError):
        Packing(**{name: -1})
