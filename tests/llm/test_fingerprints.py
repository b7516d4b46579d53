import hashlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from pytest import approx

from tests.builders import collect_sorted_rows
from tests.llm.builders import documents, random_text
from tickloom.llm.fingerprints import (
    delete_paragraphs,
    fingerprint,
    fingerprint_documents,
    insert_paragraphs,
    likeness,
)


def make_paragraphs(start, end):
    return "\n".join(random_text(n, 8) for n in range(start, end))


def compute_fingerprints(spark, *texts):
    return [
        value
        for _, value in collect_sorted_rows(
            fingerprint_documents(documents(spark, texts))
        )
    ]


def test_32_bit_lanes_are_modular_sum_of_paragraph_digests(spark):
    text = make_paragraphs(0, 20_000) + "\né\né"
    lanes = np.array(
        [
            np.frombuffer(hashlib.sha512(line.encode()).digest(), ">u4")
            for line in text.split("\n")
        ]
    )
    assert (
        compute_fingerprints(spark, text)[0][:128]
        == lanes.sum(axis=0).astype(">u4").tobytes().hex()
    )


def test_16_bit_lanes_are_signed_shingle_counts(spark):
    lines = [random_text(1, 900), "alone", random_text(2, 40), "é " * 70_000 + "end"]
    shingle_counts = Counter(
        tuple(words[start : start + 4])
        for words in map(str.split, lines)
        for start in range(max(len(words) - 3, 1))
    )
    shingles_df = spark.createDataFrame(
        [(list(words), n) for words, n in shingle_counts.items()],
        "words array<string>, n long",
    )
    lanes = np.zeros(256, np.int64)
    for shingle_hash, n in shingles_df.select(F.hash("words"), "n").collect():
        lanes[shingle_hash >> 2 & 255] += -n if shingle_hash & 2 else n
    assert (
        compute_fingerprints(spark, "\n".join(lines))[0][128:]
        == lanes.astype(">u2").tobytes().hex()
    )


def test_fingerprint_ignores_order_and_blank_lines_but_not_duplicates(spark):
    original, reordered, duplicated, *empty = compute_fingerprints(
        spark, "a\nb", "\n b\r\n\na\n", "a\nb\nb", None, "", " \n"
    )
    assert original == reordered != duplicated
    assert empty == ["0" * 1152] * 3


def test_incremental_insert_and_delete_match_full_recomputation(spark):
    base_fingerprint = fingerprint(F.col("text"))
    to_delete = F.lit(make_paragraphs(0, 10))
    to_insert = F.lit(make_paragraphs(30, 40))
    updated_fingerprints = [
        insert_paragraphs(base_fingerprint, to_insert),
        delete_paragraphs(base_fingerprint, to_delete),
        insert_paragraphs(delete_paragraphs(base_fingerprint, to_insert), to_insert),
        insert_paragraphs(F.lit(None), to_insert),
    ]
    expected = compute_fingerprints(
        spark,
        make_paragraphs(0, 40),
        make_paragraphs(10, 30),
        make_paragraphs(0, 30),
        make_paragraphs(30, 40),
    )
    assert (
        documents(spark, [make_paragraphs(0, 30)])
        .select(F.array(updated_fingerprints))
        .first()[0]
        == expected
    )


def test_similarity_approximates_paragraph_jaccard_at_any_length(spark):
    spans = [
        (0, 0, 0),
        (6, 0, 6),
        (6, 3, 9),
        (6, 6, 12),
        (3000, 1000, 4000),
        (3000, 3000, 6000),
        (0, 0, 5),
    ]
    pairs_df = spark.createDataFrame(
        [
            (make_paragraphs(0, end), make_paragraphs(*other_span))
            for end, *other_span in spans
        ],
        "a string, b string",
    )
    actual = pairs_df.select(
        likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))
    ).collect()
    assert [value for (value,) in actual] == approx(
        [1, 1, 1 / 3, 0, 0.5, 0, 0], abs=0.1
    )


def test_similarity_reflects_edits_within_a_paragraph(spark):
    old_words = random_text(1, 400).split()
    new_words = random_text(2, 400).split()
    edited_df = documents(
        spark,
        [
            " ".join(old_words[:prefix_len] + new_words[prefix_len:])
            for prefix_len in (399, 300, 200, 0)
        ],
    )
    similarity = likeness(
        fingerprint(F.lit(" ".join(old_words))), fingerprint(F.col("text"))
    )
    actual = [
        value
        for _, value in collect_sorted_rows(
            edited_df.select("doc_id", similarity.alias("likeness"))
        )
    ]
    assert actual == approx([1, 0.6, 1 / 3, 0], abs=0.1) and actual[0] < 1


def test_preserves_all_input_rows(spark):
    docs_df = documents(spark, ["a", "a", "a"], [1, 1, None])
    assert collect_sorted_rows(fingerprint_documents(docs_df), "doc_id") == [
        (None,),
        (1,),
        (1,),
    ]
    assert fingerprint_documents(docs_df.limit(0)).isEmpty()
