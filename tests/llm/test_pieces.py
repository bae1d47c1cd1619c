"""Tests for n-best segmentation against exhaustive enumeration and SentencePiece's unigram encoder."""

import random
import struct

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col
from sentencepiece import SentencePieceProcessor

from pumpjack.llm.lattice import UNMERGED_PENALTY, PieceModel
from pumpjack.llm.pieces import DEFAULT_MODEL, decode, encode, segmentation
from pumpjack.llm.vocabularies import read_vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_random_text,
)
from tests.support import frame, to_sorted_tuples

# Piece types defined by the SentencePiece model format.
NORMAL, UNKNOWN, BYTE = 1, 2, 6


@pytest.fixture(scope="module")
def serialized():
    return read_vocabulary(None, DEFAULT_MODEL)


def get_n_best_segmentations(spark, texts, n_best, model_path=None):
    """Return the (score, ids) pairs for each text, highest score first."""
    paths = array(*map(segmentation, range(1, n_best + 1))).alias("paths")
    rows = collect_sorted_by_id(
        encode(documents(spark, texts), model_path, n_best).select("*", paths)
    )
    return [
        list(
            zip(
                [row["score"], *(alt["score"] for alt in row["alternatives"])],
                row["paths"],
            )
        )
        for row in rows
    ]


def build_unigram_model(scores, byte_fallback=True):
    """Serialize a unigram model protobuf: pieces (field 1), trainer settings (2) and an identity normalizer (3)."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    pieces = [
        encode_piece("<unk>", 0, UNKNOWN),
        *(
            encode_piece(f"<0x{byte:02X}>", 0, BYTE)
            for byte in range(256 * byte_fallback)
        ),
    ]
    pieces += [encode_piece(text, score, NORMAL) for text, score in scores.items()]
    return (
        b"".join(pieces)
        + encode_field(2, b"\x18\x01\x98\x02" + bytes([byte_fallback]))
        + encode_field(3, b"\x20\x00")
    )


def test_n_best_paths_match_exhaustive_enumeration(spark, serialized):
    model = PieceModel(serialized)
    reference = SentencePieceProcessor(model_proto=serialized)
    piece_ids = {
        text: i
        for i, text in enumerate(model.surfaces.to_pylist())
        if i > model.byte_pieces.max()
    }

    def enumerate_paths(suffix):
        prefix_lengths = [
            size for size in range(1, len(suffix) + 1) if suffix[:size] in piece_ids
        ]
        return (
            [
                [piece_ids[suffix[:size]], *tail]
                for size in prefix_lengths
                for tail in enumerate_paths(suffix[size:])
            ]
            if suffix
            else [[]]
        )

    def score_path(ids):
        prefix_encodings = [
            reference.encode(reference.decode(ids[:end])) or ids[:1]
            for end in range(1, len(ids) + 1)
        ]
        return model.scores[ids].sum() - UNMERGED_PENALTY * sum(
            encoding[-1] != i for encoding, i in zip(prefix_encodings, ids)
        )

    texts = ["a", "then in on", "the the the", "éa  b", "lattice", "1 2", "7"]
    for text, actual in zip(texts, get_n_best_segmentations(spark, texts, 40)):
        scores = {
            tuple(ids): score_path(ids) for ids in enumerate_paths(f" {text}".encode())
        }
        assert [score for score, _ in actual] == sorted(scores.values(), reverse=True)[
            :40
        ]
        assert [scores.pop(tuple(ids)) for _, ids in actual] == [
            score for score, _ in actual
        ]


def test_bpe_best_path_matches_sentencepiece(spark, serialized, data_dir):
    reference = SentencePieceProcessor(model_proto=serialized)
    rng = random.Random(0)
    pieces = [
        reference.id_to_piece(i).replace("▁", " ")
        for i in range(reference.get_piece_size())
    ]
    texts = pq.read_table(data_dir / "sf0.01" / "documents.parquet")["text"].to_pylist()
    texts += [
        "".join(rng.choices(pieces[: rng.choice([600, 3000, None])], k=100))
        for _ in range(2000)
    ]
    texts += [piece * rng.randint(2, 70) for piece in [*pieces[:3000], *" -=.🙂" * 30]]
    assert [
        row["ids"]
        for row in collect_sorted_by_id(encode(documents(spark, texts), n_best=1))
    ] == reference.encode(texts)


def test_unigram_model_matches_sentencepiece(spark, tmp_path):
    rng = random.Random(1)
    pieces = [
        "▁",
        "a",
        "b",
        "c",
        "ab",
        "bc",
        "ca",
        "abc",
        "▁a",
        "▁ab",
        "c▁",
        "c▁a",
        "bb",
    ]
    scores = {piece: -rng.randint(64, 640) / 64 for piece in pieces}
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(build_unigram_model(scores))
    reference = SentencePieceProcessor(model_file=str(model_path))
    texts = ["abc" + "".join(rng.choices("aabbcc ", k=30)) for _ in range(25)]
    for text, actual in zip(
        texts, get_n_best_segmentations(spark, texts, 5, str(model_path))
    ):
        expected = [
            sum(scores[reference.id_to_piece(i)] for i in ids)
            for ids in reference.nbest_encode_as_ids(text, 5)
        ]
        assert [score for score, _ in actual] == expected
        assert {reference.decode(ids) for _, ids in actual} == {text}


def test_edge_case_and_long_texts_round_trip_for_every_segmentation(spark, serialized):
    texts = [
        *EDGE_CASE_TEXTS,
        "  spaces  ",
        "<s><0x41></s>",
        "a" * 70_000,
        generate_random_text(random.Random(2), 200_000),
    ]
    decoded_cols = [decode(segmentation(rank)).alias(f"rank_{rank}") for rank in (1, 2)]
    rows = collect_sorted_by_id(
        encode(documents(spark, texts)).select("*", *decoded_cols)
    )
    reference = SentencePieceProcessor(model_proto=serialized)
    for text, row in zip(texts, rows, strict=True):
        assert row["round_trip"] and row["n_pieces"] == len(row["ids"])
        assert row["rank_1"] == reference.decode(row["ids"]) == (text or "")
        assert row["rank_2"] == (text if row["alternatives"] else "")


def test_tie_breaking_is_independent_of_other_rows(spark):
    text = "banana " * 9
    assert (
        get_n_best_segmentations(spark, [text], 4)
        == get_n_best_segmentations(spark, ["ban an a", "nana"] * 20 + [text], 4)[-1:]
    )


def test_invalid_ids_decode_to_replacement_characters(spark):
    df = frame(
        spark,
        "n int, ids array<int>",
        (0, None),
        (1, [1, 2]),
        (2, [0, None, -5, 10**6]),
        (3, [3 + 0xFF]),
    )
    assert to_sorted_tuples(df.select("n", decode(col("ids")))) == [
        (0, ""),
        (1, ""),
        (2, "�" * 4),
        (3, "�"),
    ]


def test_handles_null_ids_duplicates_and_empty_input(spark):
    docs = frame(spark, "doc_id long, text string", (None, "a"), (1, "a"), (1, "a"))
    assert to_sorted_tuples(encode(docs, n_best=1), "doc_id", "alternatives") == [
        (1, []),
        (1, []),
        (None, []),
    ]
    assert encode(documents(spark, [])).collect() == []


def test_rejects_model_without_byte_fallback():
    with pytest.raises(ValueError, match="byte fallback"):
        PieceModel(build_unigram_model({"a": -1.5}, byte_fallback=False))
