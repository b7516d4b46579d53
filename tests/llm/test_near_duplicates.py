import random
from itertools import combinations, pairwise

import pytest

from tests.builders import collect_sorted_rows
from tests.comparison import assert_same_rows
from tests.llm.builders import documents, random_text
from tickloom.llm import minhash, queries
from tickloom.llm.linking import connected_components
from tickloom.llm.near_duplicates import (
    drop_near_duplicates,
    build_lsh_index,
    near_duplicate_groups,
)


def reference_duplicate_groups(texts, threshold_pct):
    tokenized_texts = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}
        for words in tokenized_texts
    ]
    roots = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= threshold_pct * len(
            shingles[a] | shingles[b]
        ):
            roots = [
                min(roots[a], roots[b]) if root in (roots[a], roots[b]) else root
                for root in roots
            ]
    return [(n, len(shingles[n]), root, n == root) for n, root in enumerate(roots)]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] += str(rng.random())
    return " ".join(words)


@pytest.mark.parametrize("block_size", [4, 1024])
def test_groups_match_reference_regardless_of_block_size(spark, block_size):
    rng = random.Random(1)
    words = random_text(1, 400).split()
    near_threshold_texts = [
        apply_random_edits(random_text(2, 150), rng.choice([1, 1, 2, 3]), rng)
        for _ in range(40)
    ]
    chained_texts = [" ".join(words[start : start + 104]) for start in range(0, 100, 6)]
    boundary_texts = [
        " ".join(words[250:354]),
        " ".join(words[250:339]),
        random_text(3, 104),
        random_text(3, 88),
    ]
    texts = [
        *near_threshold_texts,
        *chained_texts,
        *boundary_texts,
        None,
        "",
        " ",
        "Two words",
        "two\tWORDS ",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    assert collect_sorted_rows(
        near_duplicate_groups(documents(spark, texts), 0.85, block_size=block_size)
    ) == reference_duplicate_groups(texts, 85)


@pytest.mark.parametrize("threshold", [0.8, 0.85, 1.0])
def test_signatures_within_hamming_radius_always_share_an_lsh_bucket(spark, threshold):
    radius = minhash.hamming_radius(threshold, 1e-6)
    length = minhash.SIGNATURE_LENGTH
    rng = random.Random(2)
    evenly_spaced = [
        {(shift + n * length // radius) % length for n in range(radius)}
        for shift in range(6)
    ]
    mismatch_sets = [
        set(),
        *evenly_spaced,
        *(set(rng.sample(range(length), radius)) for _ in range(50)),
    ]
    rows = [
        (n, bytes(position in mismatches for position in range(length)))
        for n, mismatches in enumerate(mismatch_sets)
    ]
    entries = collect_sorted_rows(
        build_lsh_index(spark.createDataFrame(rows, "id long, payload binary"), radius),
        "id",
        "group",
    )
    base_buckets = {bucket for signature_id, bucket in entries if signature_id == 0}
    assert {
        signature_id for signature_id, bucket in entries if bucket in base_buckets
    } == set(range(len(mismatch_sets)))


def test_long_shuffled_chain_forms_one_connected_component(spark):
    node_ids = random.Random(3).sample(range(60), 60)
    edges_df = spark.createDataFrame(
        [*pairwise(node_ids), (99, 98), (97, 97)], "id long, root long"
    )
    assert collect_sorted_rows(connected_components(edges_df)) == [
        *((n, 0) for n in range(1, 60)),
        (99, 98),
    ]


def test_deduplication_keeps_one_row_per_group_and_rows_with_null_id_or_no_text(
    spark, no_broadcasts
):
    long_text = random_text(4, 200_000)
    expected_rows = [
        (1, long_text),
        (3, random_text(5)),
        (None, random_text(5)),
        (4, None),
        (5, None),
        (6, ""),
    ]
    duplicate_rows = [
        (2, f"{long_text} more"),
        (3, random_text(5)),
        (7, random_text(5).upper()),
    ]

    def make_docs_df(rows):
        return documents(
            spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
        )

    assert_same_rows(
        drop_near_duplicates(make_docs_df(expected_rows + duplicate_rows)),
        make_docs_df(expected_rows),
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_documents_match_reference(spark, data_root):
    sf_dir = f"{data_root}/sf0.001"
    texts = [
        text
        for _, text in collect_sorted_rows(
            queries.read_table(spark, sf_dir, "documents"), "doc_id", "text"
        )
    ]
    assert collect_sorted_rows(
        queries.near_duplicate_components(spark, sf_dir)
    ) == reference_duplicate_groups(texts, 85)
