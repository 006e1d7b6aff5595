from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallywick.llm import viterbi
from tallywick.llm.pieces import (
    UNKNOWN_TEXT,
    SentencePieceCodec,
    decode_pieces,
    encode_pieces,
)
from tallywick.llm.queries import PIECE_VOCABULARY, sentence_pieces
from tallywick.llm.viterbi import INITIAL_WINDOW, StreamingViterbi
from tallywick.llm.vocabularies import resolve_vocabulary_path
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, documents, prose
from tests.support import read_table_rows

PIECE_SCORES = {
    "a": -3.0,
    "b": -3.5,
    "aa": -4.0,
    "ab": -4.25,
    "ba": -7.5,
    "abab": -7.0,
    "bbb": -5.0,
    "aabba": -9.0,
}
FRAGMENTS = [
    *" \n\t\r.-=*aeté▁日🙂",
    "    ",
    "the",
    "ing",
    "tion",
    "----",
    "international",
]


def unigram_gain(previous, piece):
    return PIECE_SCORES.get(piece, -20.0)


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_vocabulary_path(PIECE_VOCABULARY)


@pytest.fixture(scope="module")
def library(vocabulary):
    return SentencePieceProcessor(model_file=vocabulary)


@pytest.fixture(scope="module")
def codec(vocabulary):
    return SentencePieceCodec(Path(vocabulary).read_bytes())


@given(st.lists(st.text("aabbc", max_size=60)))
def test_streaming_viterbi_finds_optimal_score(texts):
    @cache
    def best_score(text):
        prefixes = [
            text[:end]
            for end in range(1, len(text) + 1)
            if end == 1 or text[:end] in PIECE_SCORES
        ]
        return max(
            (
                unigram_gain("", piece) + best_score(text[len(piece) :])
                for piece in prefixes
            ),
            default=0,
        )

    segmenter = StreamingViterbi(PIECE_SCORES, unigram_gain)
    for text in texts:
        pieces = segmenter.segment(text)
        assert "".join(pieces) == text and sum(
            unigram_gain("", piece) for piece in pieces
        ) == best_score(text)


def test_window_stays_bounded_and_pieces_are_committed_incrementally():
    segmenter = StreamingViterbi(PIECE_SCORES, unigram_gain)
    window = INITIAL_WINDOW
    chars_committed = 0
    for chars_read, char in enumerate("aabbababbbbaab" * 50, 1):
        pieces, window = segmenter.advance(window, char)
        chars_committed += sum(map(len, pieces))
        assert len(window) <= 5 and chars_read - chars_committed <= 15


def test_step_cache_eviction_does_not_change_segmentation(monkeypatch):
    text = "aabbababbbbaab" * 9 + "a" * 101
    expected = StreamingViterbi(PIECE_SCORES, unigram_gain).segment(text)
    monkeypatch.setattr(viterbi, "MAX_REMEMBERED_STEPS", 7)
    assert StreamingViterbi(PIECE_SCORES, unigram_gain).segment(text) == expected


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_codec_matches_sentencepiece(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_arrow().to_pylist() == library.encode(texts)
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_query_token_ids_match_sentencepiece(small, data_root, library):
    encoded = {
        row["doc_id"]: library.encode(row["text"])
        for row in read_table_rows(data_root / "sf0.001", "documents")
    }
    expected = sorted((doc_id, ids, len(ids), True) for doc_id, ids in encoded.items())
    assert (
        sorted(sentence_pieces(small, str(data_root / "sf0.001")).collect()) == expected
    )


def test_edge_case_rows_round_trip(small, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 30_000).replace(" ", ""),
        "twice",
        "twice",
        "a▁b",
    ]
    encoded_df = encode_pieces(
        documents(small, [(None, text) for text in texts], clashing=True), vocabulary
    )
    rows = decode_pieces(encoded_df, vocabulary, text="decoded").collect()
    assert len(rows) == len(texts) and all(
        row[5:-4] == CONFLICTING_COLUMNS for row in rows
    )
    assert all(
        row.round_trip == (row.decoded == (row.text or "")) == (row.text != "a▁b")
        for row in rows
    )
    assert encode_pieces(documents(small, []), vocabulary).isEmpty()


def test_special_and_invalid_ids_decode_without_error(small, vocabulary):
    df = small.createDataFrame(
        list(zip([None, [], [1, 2], [None], [-1], [10**6], [258]])), "ids array<int>"
    )
    unknown = UNKNOWN_TEXT.removeprefix(" ")
    assert [row.text for row in decode_pieces(df, vocabulary).collect()] == [
        "",
        "",
        "",
        *[unknown] * 3,
        "�",
    ]
