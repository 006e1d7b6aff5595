import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tallywick.llm.queries import BYTE_VOCABULARY, token_file_index
from tallywick.llm.token_files import TextEncoder, read_token_files, write_token_files
from tallywick.llm.vocabularies import resolve_vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import read_table_rows

FRAGMENTS = [*" .,!'\n\t  　\x1c\x85aZé1’", "'s", "  ", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_vocabulary_path(BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def plain_ids(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return TextEncoder(Path(vocabulary).read_bytes(), 0)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_encoding_distinct_words_matches_encoding_whole_texts(
    encoder, plain_ids, texts
):
    assert encoder.encode(pa.array(texts)).to_arrow().to_pylist() == [
        plain_ids(text) for text in texts
    ]


def test_other_tokenizers_encode_whole_texts_and_large_ids_use_uint32():
    path = resolve_vocabulary_path("word_bpe_49k.json")
    uint32_encoder = TextEncoder(Path(path).read_bytes(), 70_000)
    expected = Tokenizer.from_file(path).encode(
        "Two  words.", add_special_tokens=False
    ).ids + [70_000]
    assert (
        uint32_encoder.dtype == np.uint32
        and uint32_encoder.encode(pa.array(["Two  words."]))[0].tolist() == expected
    )


def test_token_file_index_matches_reference_implementation(small, data_root, plain_ids):
    rows = sorted(
        read_table_rows(data_root / "sf0.001", "documents"),
        key=lambda row: row["doc_id"],
    )
    encoded_docs = [np.array(plain_ids(row["text"]), "<u4") for row in rows]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (row["doc_id"], offset, len(ids), zlib.crc32(ids))
        for row, offset, ids in zip(rows, offsets, encoded_docs)
    ]
    assert (
        sorted(token_file_index(small, str(data_root / "sf0.001")).collect())
        == expected
    )


def test_edge_case_rows_round_trip_in_id_order(large, tmp_path, vocabulary, plain_ids):
    rows = [
        (None, "no id"),
        (-5, prose(1, 60_000)),
        (3, "twice"),
        (3, "twice"),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    df = documents(large, rows[::-1], clashing=True)
    manifest = (
        write_token_files(df, str(tmp_path), vocabulary, end_id=0, shards=5)
        .orderBy("shard")
        .collect()
    )
    stored_rows = read_token_files(large, str(tmp_path)).orderBy("start").collect()
    assert [(row.doc_id, row.ids) for row in stored_rows] == [
        (doc_id, plain_ids(text)) for doc_id, text in rows
    ]

    tokens = np.concatenate(
        [
            np.memmap(tmp_path / f"{shard.name}.tokens", shard.dtype, "r")
            for shard in manifest
        ]
    )
    offsets = [
        shard.token_base + np.fromfile(tmp_path / f"{shard.name}.offsets", "<u8")[:-1]
        for shard in manifest
    ]
    assert len(manifest) > 1 and tokens.tolist() == sum(
        (row.ids for row in stored_rows), []
    )
    assert np.concatenate(offsets).tolist() == [row.start for row in stored_rows]


def test_empty_input_writes_empty_corpus_that_cannot_be_overwritten(
    small, tmp_path, vocabulary
):
    write_token_files(documents(small, []), str(tmp_path), vocabulary, end_id=0)
    assert read_token_files(small, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(small, [(1, "more")]), str(tmp_path), vocabulary, end_id=0
        )


def test_ignores_orphaned_files_and_rejects_truncated_files(
    small, tmp_path, vocabulary
):
    (shard,) = write_token_files(
        documents(small, [(1, "a b")]), str(tmp_path), vocabulary, end_id=0
    ).collect()
    (tmp_path / "shard-000000-lost.tokens").write_bytes(b"\1\0")
    assert [
        row.n_tokens for row in read_token_files(small, str(tmp_path)).collect()
    ] == [3]
    (tmp_path / f"{shard.name}.tokens").write_bytes(b"\1\0")
    with pytest.raises(PythonException, match="sizes"):
        read_token_files(small, str(tmp_path)).collect()
