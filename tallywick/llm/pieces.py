"""SentencePiece tokenization using streaming Viterbi search, and decoding of token ids back to text."""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallywick.llm.arrays import RaggedArray, map_texts, split_at, to_binary, utf8_bytes
from tallywick.llm.viterbi import StreamingViterbi
from tallywick.llm.vocabularies import broadcast_vocabulary

# Placeholders for a space inside a piece and for an unknown piece in decoded text.
SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "

_PAIR_CACHE_SIZE = 100_000
# Encoding and decoding a chunk uses about 40 times its size in memory.
_CHUNK_BYTES = 1024 * 1024


class SentencePieceCodec:
    """Encoder and decoder for a SentencePiece model. The library is only used to load it and normalise text.

    A unigram model scores a path by its pieces' log probabilities. A BPE model has integer merge
    ranks instead. With BPE, a piece may follow another only if applying the merges to their concatenation
    yields the same two pieces. Exactly one path satisfies this constraint: the BPE segmentation.
    """

    def __init__(self, model: bytes):
        self._model = processor = SentencePieceProcessor(model_proto=model)
        pieces = [
            processor.id_to_piece(n).replace(SPACE_MARK, " ")
            for n in range(processor.get_piece_size())
        ]
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        self._ids = {
            piece: n
            for n, piece in enumerate(pieces)
            if not any(check(n) for check in special_checks)
        }
        self._scores = {piece: processor.get_score(n) for piece, n in self._ids.items()}
        self._byte_ids = {
            int(piece[1:-1], 16): n
            for n, piece in enumerate(pieces)
            if processor.is_byte(n)
        }
        self._unknown_score = min(self._scores.values()) - 10
        self._is_seam = _build_boundary_table(self._ids)
        self._adds_space = processor.normalize("a").startswith(SPACE_MARK)
        self._surfaces = utf8_bytes(
            pa.array([self._surface(n, piece) for n, piece in enumerate(pieces)])
        )

        is_bpe = all(score.is_integer() for score in self._scores.values())
        score_fn = (
            lru_cache(_PAIR_CACHE_SIZE)(self._merge_gain)
            if is_bpe
            else self._unigram_gain
        )
        self._search = StreamingViterbi(self._ids, score_fn)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode texts as token ids, splitting at boundaries no piece crosses so each distinct span is searched once."""
        normalised = (
            self._model.normalize(text).replace(SPACE_MARK, " ")
            for text in np.asarray(texts)
        )
        encoded = utf8_bytes(pa.array(normalised, pa.large_string()))
        byte_pairs = encoded.values[:-1].astype(np.uint16) << 8 | encoded.values[1:]
        spans, sequences = split_at(
            encoded, np.flatnonzero(self._is_seam[byte_pairs]) + 1
        )
        return sequences.expand(
            RaggedArray.from_lists(map(self._span_ids, spans), np.int32)
        )

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of token ids to text."""
        in_vocabulary = (ids.values >= 0) & (ids.values < len(self._surfaces))
        valid_ids = RaggedArray(
            np.where(in_vocabulary, ids.values, self._model.unk_id()).astype(np.int32),
            ids.offsets,
        )
        texts = (
            text_bytes.decode(errors="replace")
            for text_bytes in np.asarray(to_binary(valid_ids.expand(self._surfaces)))
        )
        return pa.array(
            [text.removeprefix(" " if self._adds_space else "") for text in texts],
            pa.string(),
        )

    def _span_ids(self, span: str) -> list[int]:
        pieces = self._search.segment(span)
        ids = list(map(self._ids.get, pieces))
        if None not in ids:
            return ids
        return [
            n
            for piece, piece_id in zip(pieces, ids)
            for n in (self._spelled(piece) if piece_id is None else [piece_id])
        ]

    def _spelled(self, char: str) -> list[int]:
        """Encode an out-of-vocabulary character with byte fallback if available, otherwise as the unknown id."""
        return (
            [self._byte_ids[byte] for byte in char.encode()]
            if self._byte_ids
            else [self._model.unk_id()]
        )

    def _surface(self, piece_id: int, name: str) -> bytes:
        if self._model.is_byte(piece_id):
            return bytes([int(name[1:-1], 16)])
        if self._model.is_control(piece_id):
            return b""
        return (UNKNOWN_TEXT if self._model.is_unknown(piece_id) else name).encode()

    def _unigram_gain(self, previous: str, piece: str) -> float:
        return self._scores.get(piece, self._unknown_score)

    def _merge_gain(self, previous: str, piece: str) -> float | None:
        parts = list(previous + piece)
        while len(parts) > 1:
            ranks = [
                self._scores.get(left + right, -np.inf)
                for left, right in pairwise(parts)
            ]
            if max(ranks) == -np.inf:
                break
            merge_index = ranks.index(max(ranks))
            parts[merge_index : merge_index + 2] = [
                parts[merge_index] + parts[merge_index + 1]
            ]
        return 0.0 if parts == ([previous, piece] if previous else [piece]) else None


def encode_pieces(
    documents: DataFrame, model_path: str, *, text: str = "text"
) -> DataFrame:
    """Tokenize each full text, adding ``ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the input).

    The ids match the ``sentencepiece`` library's output for models without user-defined symbols.
    Null or empty text yields no tokens. The round trip fails only where the model is lossy, such as
    when it treats a literal U+2581 as a space. Rows are encoded independently, without a shuffle.
    """
    get_codec = broadcast_vocabulary(
        documents.sparkSession, model_path, SentencePieceCodec
    )

    def encode(texts: pa.Array) -> pa.Array:
        ids = get_codec().encode(texts)
        return pa.StructArray.from_arrays(
            [ids.to_arrow(), pc.equal(get_codec().decode(ids), texts)],
            ["ids", "round_trip"],
        )

    encoded = map_texts(
        text, encode, "struct<ids: array<int>, round_trip: boolean>", _CHUNK_BYTES
    )
    ids = F.col("ids.ids")
    round_trip = F.col("ids.round_trip")
    result_cols = {
        "ids": ids,
        "n_tokens": F.size(ids).cast("long"),
        "round_trip": round_trip,
    }
    return documents.withColumn("ids", encoded).withColumns(result_cols)


def decode_pieces(
    df: DataFrame, model_path: str, *, ids: str = "ids", text: str = "text"
) -> DataFrame:
    """Decode each array of ``ids`` into a ``text`` column.

    A null array decodes to an empty string. Control ids are skipped, null or out-of-vocabulary ids
    decode to ``UNKNOWN_TEXT``, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    get_codec = broadcast_vocabulary(df.sparkSession, model_path, SentencePieceCodec)

    def decode(id_lists: pa.Array) -> pa.Array:
        return get_codec().decode(RaggedArray.from_arrow(id_lists))

    return df.withColumn(text, F.arrow_udf(decode, "string")(ids))


def _build_boundary_table(pieces: Iterable[str]) -> np.ndarray:
    """Build a lookup table flagging each byte pair that is a character boundary no piece crosses."""
    is_boundary = np.ones((256, 256), bool)
    is_boundary[:, 0x80:0xC0] = False
    for left, right in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        is_boundary[left, right] = False
    return is_boundary.ravel()
