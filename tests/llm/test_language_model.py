import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
from pytest import approx

from tests.builders import collect_sorted_rows
from tests.llm.builders import documents, random_text
from tickloom.llm import arrays, queries
from tickloom.llm.hidden_markov import HiddenMarkovModel
from tickloom.llm.language_model import fit_language_model, score_documents


def tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


def reference_unigram_scores(train_texts, texts):
    counts = Counter(token for text in train_texts for token in tokens(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            approx(
                sum(
                    math.log10((counts[token] + 0.1) / smoothed_total)
                    for token in doc_tokens
                )
            ),
        )
        for doc_tokens in map(tokens, texts)
    ]


def test_forward_backward_matches_brute_force_path_enumeration():
    model = HiddenMarkovModel.from_counts(
        np.random.default_rng(0).random((4 + 3 + 1, 3)) * 9
    )
    sequences = [[2], [0, 3, 3, 1, 2], [1, 0, 0]]
    likelihoods = []
    expected_counts = np.zeros((8, 3))
    for symbols in sequences:
        path_probabilities = {
            path: model.initial[path[0]]
            * model.emission[path, symbols].prod()
            * math.prod(model.transition[step] for step in pairwise(path))
            for path in product(range(3), repeat=len(symbols))
        }
        likelihoods.append(sum(path_probabilities.values()))
        for path, probability in path_probabilities.items():
            row_indices = [*symbols, 7, *(4 + state for state in path[:-1])]
            np.add.at(
                expected_counts, (row_indices, path * 2), probability / likelihoods[-1]
            )
    packed_sequences = np.concatenate(sequences), arrays.lengths_to_offsets(
        np.array([1, 5, 3])
    )
    assert model.log10_likelihoods(*packed_sequences) == approx(np.log10(likelihoods))
    assert model.expected_counts(*packed_sequences) == approx(expected_counts)


def test_edge_case_rows_get_exact_counts_when_vocabulary_exceeds_broadcast_limit(spark):
    train_texts = [random_text(1, 700), None, "", "A\x0ba É é\xa0x", "A\x0ba É é\xa0x"]
    texts = [*train_texts, "never seen", " ".join([random_text(2, 500)] * 100)]
    model = fit_language_model(
        documents(spark, train_texts), iterations=1, max_broadcast_tokens=5
    )
    scored_df = score_documents(
        documents(spark, texts, [None, 1, 2, 3, 3, 4, 5]), model
    )
    rows = collect_sorted_rows(scored_df)
    assert [row[1:4] for row in rows] == reference_unigram_scores(train_texts, texts)
    assert all(-math.inf < row[4] < 0 for row in rows)


def test_model_learns_word_order_and_probabilities_sum_below_one(spark):
    model = fit_language_model(
        documents(spark, ["tick tock " * n for n in range(1, 40)]), iterations=2
    )
    texts = [
        " ".join(words)
        for length in range(7)
        for words in product(["tick", "tock"], repeat=length)
    ]
    scores = dict(
        zip(
            texts,
            (
                row[4]
                for row in collect_sorted_rows(
                    score_documents(documents(spark, texts), model)
                )
            ),
            strict=True,
        )
    )
    assert scores["tick tock tick tock"] > scores["tick tick tock tock"] + 3
    assert sum(10**score for score in scores.values()) < 1


def test_handles_empty_training_and_scoring_inputs(spark):
    model = fit_language_model(documents(spark, []), iterations=1)
    assert collect_sorted_rows(score_documents(documents(spark, ["a b"]), model))[0][
        :4
    ] == (0, 3, 0, approx(0))
    assert score_documents(documents(spark, []), model).isEmpty()


def test_held_out_likelihood_exceeds_unigram_baseline(spark, data_root):
    sf_dir = f"{data_root}/sf0.01"
    texts = dict(
        collect_sorted_rows(
            queries.read_table(spark, sf_dir, "documents"), "doc_id", "text"
        )
    )
    train_texts = [
        text for doc_id, text in texts.items() if zlib.crc32(str(doc_id).encode()) % 10
    ]
    result = queries.likelihood_scores(spark, sf_dir).orderBy("doc_id").collect()
    assert [
        (row.n_tokens, row.n_known, row.base_score) for row in result
    ] == reference_unigram_scores(train_texts, texts.values())
    assert {row.train_tokens for row in result} == {
        sum(len(tokens(text)) for text in train_texts)
    }
    held_out = [row for row in result if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.25 * sum(
        row.n_tokens for row in held_out
    )
