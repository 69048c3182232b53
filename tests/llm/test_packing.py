import os
from collections import Counter, defaultdict
from itertools import cycle
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import DOCUMENT_SCHEMA, generate_text
from tests.support import assert_same_rows
from tidyacre.llm import tokens
from tidyacre.llm.packing import (
    SEQUENCES_PER_GROUP,
    first_fit_decreasing,
    explode_pieces,
    pack_documents,
)

WORD_TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
EDGE_CASE_TEXTS = [
    "",
    " \n",
    "It's 'S ΟΔΟΣ İ",
    "e \u0301e\u0301\u00a0x\x1cy",
    "a<|endoftext|>b 😀\0",
    "1,5",
]


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=40))
def test_first_fit_decreasing_matches_linear_search(lengths):
    bin_loads, expected = [0] * len(lengths), {}
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        bin_index = next(
            n for n, load in enumerate(bin_loads) if load + lengths[item] <= 20
        )
        expected[item] = (bin_index, bin_loads[bin_index])
        bin_loads[bin_index] += lengths[item]
    assert (
        dict(enumerate(zip(*first_fit_decreasing(np.array(lengths), 20)))) == expected
    )


@pytest.mark.parametrize(
    "file", [WORD_TOKENIZER, BYTE_TOKENIZER], ids=["by word", "whole"]
)
def test_encoder_matches_reference_tokenizer(file, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_BYTES", 1500)
    encoder = tokens.Encoder(Path(file).read_text())
    tokenizer = Tokenizer.from_file(file)

    @settings(max_examples=150, deadline=None, database=None)
    @given(
        st.lists(
            st.text()
            | st.text("aS' \t\v\u0301\x85.")
            | st.sampled_from(EDGE_CASE_TEXTS)
        )
    )
    def check_encoding(texts):
        ids, counts = encoder.encode(pa.array(texts, pa.string()))
        expected_ids = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected_ids, []),
            list(map(len, expected_ids)),
        )

    check_encoding()


def test_encoder_matches_tokenizer_for_all_plain_word_letters_and_punctuation():
    suffixes = cycle(["", *tokens.PUNCTUATION, "...", "?!", ".'s"])
    texts = [
        f"{c}x {c}{next(suffixes)} Th{c}{c}{next(suffixes)}" for c in tokens.LETTERS
    ]
    ids, _ = tokens.Encoder(Path(WORD_TOKENIZER).read_text()).encode(pa.array(texts))
    assert (
        ids.tolist() == Tokenizer.from_file(WORD_TOKENIZER).encode(" ".join(texts)).ids
    )


def test_documents_round_trip_through_packed_sequences(table):
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        *(generate_text(n, 3 + n % 70) for n in range(400)),
    ]
    docs = table(
        f"{DOCUMENT_SCHEMA}, ids int, length int",
        [(*row, 0, 0) for row in enumerate(texts)],
    )
    options = {"end_id": 1, "pad_id": 70_000, "capacity": 256, "pieces_per_group": 400}
    sequences = pack_documents(docs, WORD_TOKENIZER, **options)
    rows = sequences.collect()
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4")
        assert len(ids) == (row.length if row.length.bit_count() == 1 else 256)
        assert (ids[row.length :] == 70_000).all()
        end_offsets = np.cumsum([piece.length for piece in row.pieces]).tolist()
        assert [piece.offset for piece in row.pieces] + [row.length] == [
            0,
            *end_offsets,
        ]
    assert len({row.sequence_id for row in rows}) == len(rows)
    assert len({row.sequence_id // SEQUENCES_PER_GROUP for row in rows}) > 1
    assert sum(row.length for row in rows) > 0.97 * 256 * len(rows)

    restored_ids = defaultdict(list)
    tokenizer = Tokenizer.from_file(WORD_TOKENIZER)
    expected_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]
    for piece in explode_pieces(sequences).orderBy("start").collect():
        assert piece.start == len(restored_ids[piece.doc_id])
        assert piece.doc_tokens == len(expected_ids[piece.doc_id])
        restored_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert restored_ids == dict(enumerate(expected_ids))
    assert_same_rows(
        pack_documents(docs.repartition(3), WORD_TOKENIZER, **options), rows
    )


def test_duplicate_rows_are_all_packed_and_balanced_across_groups(table):
    docs = table(DOCUMENT_SCHEMA, [(1, "a")] * 900 + [(None, "a")])
    sequences = pack_documents(docs, WORD_TOKENIZER, end_id=1, pieces_per_group=100)
    pieces = explode_pieces(sequences).collect()
    assert Counter(piece.doc_id for piece in pieces) == {1: 900, None: 1}
    assert (
        max(Counter(p.sequence_id // SEQUENCES_PER_GROUP for p in pieces).values())
        < 140
    )


def test_packing_is_independent_of_task_count(table):
    docs = table(
        DOCUMENT_SCHEMA, [(n, generate_text(n, 3 + n % 40)) for n in range(200)]
    )
    options = {"end_id": 1, "capacity": 128, "pieces_per_group": 50}
    baseline = pack_documents(docs, WORD_TOKENIZER, **options).collect()
    assert len({row.sequence_id // SEQUENCES_PER_GROUP for row in baseline}) > 4
    two_task_df = pack_documents(docs, WORD_TOKENIZER, max_tasks=2, **options)
    assert {
        partition_id
        for (partition_id,) in two_task_df.selectExpr("spark_partition_id()").collect()
    } == {0, 1}
    assert_same_rows(two_task_df, baseline)


def test_empty_input_returns_no_sequences(table):
    assert pack_documents(
        table(DOCUMENT_SCHEMA, []), WORD_TOKENIZER, end_id=1
    ).isEmpty()
