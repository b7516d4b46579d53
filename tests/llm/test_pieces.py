import random
import struct
from itertools import product

import pytest
import sentencepiece

from tests.builders import collect_sorted_rows
from tests.llm.builders import documents, random_text
from tickloom.llm import pieces, queries
from tickloom.llm.piece_lattice import WORD_BOUNDARY_MARKER


def field(field_number, payload):
    return bytes([field_number << 3 | 2, len(payload)]) + payload


@pytest.fixture
def unigram_model(tmp_path):
    """Write a synthetic SentencePiece unigram model with random scores and return its path."""
    rng = random.Random(1)
    stems = [
        "".join(letters) for n in (1, 2, 3) for letters in product("abc", repeat=n)
    ]
    vocabulary = [
        WORD_BOUNDARY_MARKER,
        *(prefix + stem for stem in stems for prefix in ("", WORD_BOUNDARY_MARKER)),
    ]
    entries = [
        field(1, piece.encode())
        + b"\x15"
        + struct.pack("<f", -rng.randrange(64, 640) / 64)
        for piece in vocabulary
    ]
    unk_entry = field(1, b"<unk>") + b"\x18\x02"
    (tmp_path / "unigram.model").write_bytes(
        b"".join(field(1, entry) for entry in [unk_entry, *entries])
    )
    return str(tmp_path / "unigram.model")


def assert_matches_sentencepiece(spark, model_path, texts):
    processor = sentencepiece.SentencePieceProcessor(model_file=model_path)
    expected = processor.encode([text or "" for text in texts])
    encoded_df = pieces.encode_documents(documents(spark, texts), model_path)
    assert collect_sorted_rows(encoded_df) == [
        (n, ids, len(ids)) for n, ids in enumerate(expected)
    ]
    assert collect_sorted_rows(pieces.decode_documents(encoded_df, model_path)) == list(
        enumerate(map(processor.decode, expected))
    )


def test_bpe_model_matches_sentencepiece_on_edge_cases(spark):
    rng = random.Random(2)
    fragments = [
        *"aeinrst  .;\r\n\t\0é中🜛",
        WORD_BOUNDARY_MARKER,
        "    ",
        "the",
        "tion",
        "<s>",
        "<0x41>",
        "привет",
        "====",
        "123",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    edge_cases = [None, "", " ", " " * 100, "a" * 20_001, random_text(1, 1000) * 500]
    assert_matches_sentencepiece(spark, pieces.default_model_path(), texts + edge_cases)


def test_unigram_model_selects_highest_scoring_segmentation(spark, unigram_model):
    rng = random.Random(3)
    assert_matches_sentencepiece(
        spark,
        unigram_model,
        ["".join(rng.choices("aabbcc x", k=30)) for _ in range(300)],
    )


def test_decode_handles_null_control_and_invalid_token_ids(spark):
    rows = [(0, None), (1, [1, 264, 2]), (2, [None, 10**6]), (None, [3 + 0xC3])]
    decoded_df = pieces.decode_documents(
        spark.createDataFrame(rows, "doc_id long, token_ids array<int>"),
        pieces.default_model_path(),
    )
    assert collect_sorted_rows(decoded_df) == [
        (None, "�"),
        (0, ""),
        (1, "a"),
        (2, " ⁇  ⁇ "),
    ]


def test_reports_lossy_round_trip_per_row(spark):
    docs_df = documents(
        spark, [f"a{WORD_BOUNDARY_MARKER}b", "a", "a", None], [None, 1, 1, 2]
    )
    model_path = pieces.default_model_path()
    verified_df = pieces.encode_documents(docs_df, model_path, verify=True)
    assert collect_sorted_rows(verified_df, "doc_id", "round_trip") == [
        (None, False),
        (1, True),
        (1, True),
        (2, True),
    ]
    assert pieces.encode_documents(docs_df.limit(0), model_path).isEmpty()


def test_sample_documents_round_trip_losslessly(spark, data_root):
    assert (
        collect_sorted_rows(
            queries.piece_ids(spark, f"{data_root}/sf0.001"), "round_trip"
        )
        == [(True,)] * 200
    )
