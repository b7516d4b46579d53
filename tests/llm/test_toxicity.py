"""Tests for the toxicity classifier. The insults used here are synthetic test data."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from tests.builders import collect_sorted_rows
from tests.llm.builders import documents, random_text
from tickloom.llm import queries, subsequence_kernel, toxicity
from tickloom.schemas import INT, LONG, build_schema
from tickloom.session import create_small_dataframe

INSULTS = ("numbskull", "blockhead", "dimwit")
WORDS = ["idiot", "idixot", "aaaaaaa", "a", "", "straße", "идиот", "banana"]


def labels(spark, rows):
    return create_small_dataframe(spark, rows, build_schema(doc_id=LONG, toxic=INT))


@pytest.fixture(scope="module")
def classifier(spark):
    sentences = [
        f"{random_text(n, 6)} {INSULTS[n % 3] if n % 4 == 0 else 'head of the block'} {random_text(-n, 4)}"
        for n in range(120)
    ]
    edge_case_labels = [(0, 0), (0, 1), (1, None), (None, 1), (999, 1), (120, 1)]
    labels_df = labels(
        spark, [(n, int(n % 4 == 0)) for n in range(120)] + edge_case_labels
    )
    return toxicity.fit_toxicity(
        documents(spark, [*sentences, None]), labels_df, landmarks=200
    )


def test_subsequence_kernel_matches_reference():
    def compute_features(word):
        padded_word, weights = f"^{word}$", Counter()
        for length in subsequence_kernel.SUBSEQUENCE_LENGTHS:
            for positions in combinations(range(len(padded_word)), length):
                if (
                    gaps := positions[-1] - positions[0] + 1 - length
                ) <= subsequence_kernel.MAX_GAPS:
                    weights[
                        "".join(padded_word[position] for position in positions)
                    ] += (subsequence_kernel.DECAY**gaps)
        return {
            key: weight / np.linalg.norm(list(weights.values()))
            for key, weight in weights.items()
        }

    vectors = [compute_features(word) for word in WORDS]
    expected = [
        [sum(weight * b.get(key, 0) for key, weight in a.items()) for b in vectors]
        for a in vectors
    ]
    assert subsequence_kernel.gram_matrix(pa.array(WORDS), pa.array(WORDS)) == approx(
        np.array(expected), abs=1e-6
    )


def test_flags_obfuscated_insults_but_not_benign_substrings(spark, classifier):
    toxic_texts = [
        "You NUMBSKULL!",
        "a d.i.m.w.i.t",
        "what b l o c k h e a d says",
        "blockxhead",
        "dimmwit",
        "you-dimwit",
    ]
    clean_texts = [
        "the head of the block",
        "numb fingers in dim light",
        random_text(500, 300),
    ]
    scored_df = toxicity.score_toxicity(
        documents(spark, toxic_texts + clean_texts), classifier
    )
    assert [
        predicted
        for _, predicted in collect_sorted_rows(scored_df, "doc_id", "predicted")
    ] == [1] * 6 + [0] * 3


def test_detects_single_insult_at_end_of_long_text(spark, classifier):
    texts = [random_text(1, 1000) * 2000 + " dimwit", "x" * 300_000]
    assert collect_sorted_rows(
        toxicity.drop_toxic(documents(spark, texts), classifier), "doc_id"
    ) == [(1,)]


def test_scores_every_edge_case_row_and_preserves_columns(spark, classifier):
    docs_df = documents(
        spark, [None, "", " \n", "?!", "dimwit", "dimwit"], [1, 2, None, 4, 5, 5]
    )
    scores = collect_sorted_rows(toxicity.score_toxicity(docs_df, classifier))
    assert [(doc_id, predicted) for doc_id, _, predicted in scores] == [
        (None, 0),
        (1, 0),
        (2, 0),
        (4, 0),
        (5, 1),
        (5, 1),
    ]
    assert all(0 < score < 1 for _, score, _ in scores)
    assert toxicity.drop_toxic(docs_df, classifier).columns == docs_df.columns
    assert toxicity.score_toxicity(docs_df.limit(0), classifier).isEmpty()


def test_duplicate_toxic_examples_do_not_cause_false_positives_on_benign_words(spark):
    toxic_texts = ["the weather is fine you dimwit"] * 200 + [
        f"{random_text(n, 3)} dimwit {random_text(-n, 3)}" for n in range(6)
    ]
    docs_df = documents(
        spark,
        [
            *toxic_texts,
            "the weather is fine",
            "you",
            *(random_text(n, 30) for n in range(300)),
        ],
    )
    model = toxicity.fit_toxicity(
        docs_df, labels(spark, [(n, int(n < 206)) for n in range(508)]), landmarks=200
    )
    assert collect_sorted_rows(toxicity.drop_toxic(docs_df, model), "doc_id") == [
        (n,) for n in range(206, 508)
    ]


@pytest.mark.parametrize("rows", [[], [(0, 0)]])
def test_keeps_all_documents_when_trained_without_toxic_examples(spark, rows):
    docs_df = documents(spark, ["dimwit"])
    assert (
        toxicity.drop_toxic(
            docs_df, toxicity.fit_toxicity(docs_df, labels(spark, rows))
        ).count()
        == 1
    )


def test_held_out_recall_and_specificity(spark, data_root):
    sf_dir = f"{data_root}/sf0.1"
    held_out_df = queries.toxicity_scores(spark, sf_dir).filter("held_out")
    labeled_df = held_out_df.join(queries.read_table(spark, sf_dir, "labels"), "doc_id")
    confusion_matrix = Counter(collect_sorted_rows(labeled_df, "toxic", "predicted"))
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 0] >= 0.97 * (
        confusion_matrix[0, 0] + confusion_matrix[0, 1]
    )
