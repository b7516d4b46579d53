"""Toxicity scoring with a string-kernel support vector machine, trained on labelled sentences or documents.

A single toxic word makes a text of any length toxic, but labels do not identify that word. This is
multiple-instance learning: a text is a bag of words scored by its maximum word margin. Training alternates
between selecting each toxic text's *witness* (its most likely toxic word) and fitting the witnesses against
words from clean texts (Andrews et al., 2002).
"""

import math
import re
import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.llm import arrays
from tickloom.llm.steps import materialize, select_texts
from tickloom.llm.subsequence_kernel import WordClassifier, fit_classifier

_BATCH_BYTES = 8 << 20
_MAX_WORD_CHARS = 32
_MIN_SPACED_LETTERS = 4
_WORD_PART_PATTERN = re.compile(rf"[^\W_]{{1,{_MAX_WORD_CHARS}}}")
_SCORE_SLOPE = 3.0

# Expected rates at which a toxic word, and a word sharing a toxic stem, appear in texts labelled clean.
_LABEL_NOISE, _STEM_NOISE = 0.03, 0.1
_PREFIX_LENGTHS = (3, 5, 7)
# Log-odds threshold at which the labels alone are enough to treat a word as toxic.
_STRONG_LOG_ODDS = 7.0
_CANDIDATES_PER_TEXT = 8
_MIN_CONTEXT_WORDS = 5
_MAX_POSITIVE_WORDS = 4000
_MAX_GAPPED_POSITIVES = 256
_GAPPED_WEIGHT = 0.2
_NEGATIVES_PER_ROUND = 2500
_TRAINING_ROUNDS = 4
_MISCLASSIFICATION_COST = 10.0

_WORD_OCCURRENCES_SCHEMA = pa.schema(
    {
        "word": pa.string(),
        "toxic_id": pa.int64(),
        "context": pa.string(),
        "clean": pa.int64(),
    }
)
_ALWAYS_CLEAN_CLASSIFIER = WordClassifier(np.zeros(0, np.int64), np.zeros(0), -1.0)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    landmarks: int = 768,
) -> WordClassifier:
    """Train on a deterministic sample of up to ``max_examples`` documents in ``labels`` (``doc_id, toxic``).

    Null labels and ids are ignored, and conflicting labels resolve to toxic. With no toxic examples,
    the classifier predicts every text as clean. Only a few words per toxic example and a few
    thousand clean words are collected to the driver for fitting.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("is_toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = (
        select_texts(documents)
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("text", F.make_valid_utf8("text"))
    )
    occurrences = examples.mapInArrow(
        _extract_word_occurrences, from_arrow_schema(_WORD_OCCURRENCES_SCHEMA)
    )
    occurrences = materialize(
        occurrences.withColumn(
            "context", F.when(F.col("toxic_id").isNotNull(), F.hash("context"))
        )
    )
    # Count distinct contexts, since duplicates of a toxic text would inflate the evidence for all of its words.
    context_count = F.count_distinct(F.nvl2("word", "context", "toxic_id"))
    counts = materialize(
        occurrences.groupBy("word").agg(
            context_count.alias("toxic"), F.sum("clean").alias("clean")
        )
    )
    totals = counts.where(F.col("word").isNull()).first()
    if totals is None:
        return _ALWAYS_CLEAN_CLASSIFIER
    candidates = _find_toxic_candidates(
        occurrences,
        counts,
        toxic_share=min((totals.toxic + 1) / (totals.toxic + totals.clean + 2), 0.5),
    )
    if candidates.empty:
        return _ALWAYS_CLEAN_CLASSIFIER

    clean_words = (
        counts.where(F.col("clean") >= F.col("toxic")).select("word", "clean").dropna()
    )
    negatives = dict(clean_words.orderBy(F.xxhash64("word")).take(_NEGATIVES_PER_ROUND))
    classifier = _fit_round(candidates, negatives, _ALWAYS_CLEAN_CLASSIFIER, landmarks)
    for _ in range(_TRAINING_ROUNDS - 1):
        negatives |= _mine_hard_negatives(clean_words, classifier)
        classifier = _fit_round(candidates, negatives, classifier, landmarks)
    return classifier


def toxicity(text: Column, classifier: WordClassifier) -> Column:
    """Score a text from 0 to 1, where 0.5 or higher is toxic. Null or empty texts get the minimum score."""

    @F.arrow_udf("double")
    def toxicity_score(texts: pa.Array) -> pa.Array:
        margins = [np.zeros(0)]
        for batch in arrays.split_batches_by_bytes(
            [pa.record_batch({"text": texts})], "text", _BATCH_BYTES
        ):
            words, word_ids, offsets = _words(batch["text"])
            margins.append(
                arrays.reduce_rows(
                    np.maximum, classifier.margins(words)[word_ids], offsets, -np.inf
                )
            )
        max_margins = np.concatenate(margins).clip(
            min=min(classifier.bias, _ALWAYS_CLEAN_CLASSIFIER.bias)
        )
        return pa.array(1 / (1 + np.exp(-_SCORE_SLOPE * max_margins)))

    return toxicity_score(F.make_valid_utf8(text))


def score_toxicity(documents: DataFrame, classifier: WordClassifier) -> DataFrame:
    """Return ``doc_id, score, predicted`` for every row, without a shuffle. Ids may be null or duplicated."""
    scored = documents.select(
        "doc_id", toxicity(F.col("text"), classifier).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(documents: DataFrame, classifier: WordClassifier) -> DataFrame:
    return documents.where(toxicity(F.col("text"), classifier) < 0.5)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize like ``split_words``, but lowercase, strip punctuation and also read "w.o.r.d" and "w o r d" as "word"."""
    tokens, token_ids, offsets = arrays.split_words(texts)
    tokens = pc.utf8_trim(pc.utf8_lower(tokens), string.punctuation)
    tokens, token_ids = _join_spaced_letters(tokens, token_ids, offsets)

    is_plain = pc.and_(
        pc.utf8_is_alnum(tokens), pc.less_equal(pc.utf8_length(tokens), _MAX_WORD_CHARS)
    )
    irregular_ids = np.flatnonzero(~is_plain.to_numpy(zero_copy_only=False))
    variant_lists = pa.array(
        [_token_variants(token) for token in tokens.take(irregular_ids).to_pylist()],
        pa.list_(pa.string()),
    )
    variants, variant_offsets = arrays.flatten_lists(variant_lists)
    words = pa.concat_arrays([tokens.filter(is_plain), variants]).dictionary_encode()

    starts = np.cumsum(is_plain.to_numpy(zero_copy_only=False)) - 1
    counts = np.ones(len(tokens), np.int64)
    starts[irregular_ids], counts[irregular_ids] = len(tokens) - len(
        irregular_ids
    ) + variant_offsets[:-1], np.diff(variant_offsets)
    word_ids_by_token = arrays.list_array(
        words.indices.take(arrays.ranges(starts, counts)),
        arrays.lengths_to_offsets(counts),
    )
    word_ids, token_offsets = arrays.flatten_lists(word_ids_by_token.take(token_ids))
    return words.dictionary, word_ids.to_numpy(), token_offsets[offsets]


def _token_variants(token: str) -> list[str]:
    parts = _WORD_PART_PATTERN.findall(token)
    joined = "".join(parts)
    return (
        [*parts, joined] if len(parts) > 1 and len(joined) <= _MAX_WORD_CHARS else parts
    )


def _join_spaced_letters(
    tokens: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Replace the first token in each long run of single letters with the word that the run spells."""
    letter_positions = np.flatnonzero(
        (pc.utf8_length(tokens).to_numpy() == 1)[token_ids]
    )
    run_offsets = arrays.run_offsets(
        letter_positions
        - np.arange(len(letter_positions))
        + np.searchsorted(offsets, letter_positions, "right")
    )
    is_long = np.diff(run_offsets) >= _MIN_SPACED_LETTERS
    starts = letter_positions[run_offsets[:-1][is_long]]
    lengths = np.diff(run_offsets)[is_long]
    letter_runs = arrays.list_array(
        tokens.take(token_ids[arrays.ranges(starts, lengths)]),
        arrays.lengths_to_offsets(lengths),
    )
    token_ids = token_ids.copy()
    token_ids[starts] = len(tokens) + np.arange(len(starts))
    return pa.concat_arrays([tokens, pc.binary_join(letter_runs, "")]), token_ids


def _extract_word_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a row per distinct word in each toxic text, plus each word's document frequency in clean texts.

    The context is the two words around the first occurrence. A null sentinel word is appended to every
    text, so its counts give the total number of texts.
    """
    for batch in arrays.split_batches_by_bytes(batches, "text", _BATCH_BYTES // 2):
        words, word_ids, offsets = _words(batch["text"])
        word_ids, offsets = np.insert(
            word_ids, offsets[1:], len(words)
        ), offsets + np.arange(len(offsets))
        words = pa.concat_arrays([words, pa.nulls(1, pa.string())])
        text_indices = arrays.offsets_to_row_indices(offsets)
        _, first_positions = np.unique(
            text_indices * len(words) + word_ids, return_index=True
        )
        is_toxic = batch["is_toxic"].to_numpy(zero_copy_only=False)[
            text_indices[first_positions]
        ]

        toxic_positions = first_positions[is_toxic]
        prev_word, word, next_word = (
            words.take(word_ids.take(toxic_positions + shift, mode="wrap"))
            for shift in (-1, 0, 1)
        )
        context = pc.binary_join_element_wise(
            prev_word, next_word, " ", null_handling="replace"
        )
        yield pa.record_batch(
            [
                word,
                batch["doc_id"].take(text_indices[toxic_positions]),
                context,
                np.zeros_like(toxic_positions),
            ],
            schema=_WORD_OCCURRENCES_SCHEMA,
        )
        clean_counts = np.bincount(
            word_ids[first_positions[~is_toxic]], minlength=len(words)
        )
        null_columns = [
            pa.nulls(len(words), dtype) for dtype in (pa.int64(), pa.string())
        ]
        yield pa.record_batch(
            [words, *null_columns, clean_counts], schema=_WORD_OCCURRENCES_SCHEMA
        ).filter(clean_counts > 0)


def _find_toxic_candidates(
    occurrences: DataFrame, counts: DataFrame, toxic_share: float
) -> pd.DataFrame:
    """Return the top candidate words per toxic text, ranked by the log odds that their labels are not due to chance.

    Rare variants of a toxic word have little evidence of their own, so they get a boost from a stem with strong evidence.
    """

    def log_odds(toxic_count: Column, clean_count: Column, noise: float) -> Column:
        return toxic_count * math.log(
            (1 - noise) / toxic_share
        ) + clean_count * math.log(noise / (1 - toxic_share))

    stems = F.array(
        [
            F.when(F.length("word") > length, F.substring("word", 1, length))
            for length in _PREFIX_LENGTHS
        ]
    )
    stemmed = counts.withColumn("stem", F.explode_outer(F.array_compact(stems)))
    boost = F.least(
        log_odds(F.sum("toxic"), F.sum("clean"), _STEM_NOISE) - _STRONG_LOG_ODDS,
        F.lit(_STRONG_LOG_ODDS),
    )
    stem_boosts = (
        stemmed.groupBy("stem").agg(boost.alias("help")).where(F.col("help") > 0)
    )
    word_evidence = (
        stemmed.withColumn(
            "own", log_odds(F.col("toxic"), F.col("clean"), _LABEL_NOISE)
        )
        .where(F.col("own") > 0)
        .join(stem_boosts.hint("rebalance"), "stem", "left")
        .groupBy("word")
        .agg(F.max(F.col("own") + F.zeroifnull("help")).alias("evidence"))
    )
    rank_window = Window.partitionBy("toxic_id").orderBy(
        F.desc("evidence"), F.xxhash64("word")
    )
    scored = (
        occurrences.select("word", "toxic_id")
        .dropna()
        .join(word_evidence.hint("rebalance"), "word")
    )
    candidates = scored.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= _CANDIDATES_PER_TEXT
    )
    return (
        candidates.toArrow()
        .to_pandas()
        .sort_values(["toxic_id", "rank"], ignore_index=True)
    )


def _fit_round(
    candidates: pd.DataFrame,
    negatives: dict[str, int],
    prev_classifier: WordClassifier,
    landmarks: int,
) -> WordClassifier:
    """Fit the witnesses against the clean words, using the strongest positives and hardest negatives as landmarks."""
    positive_weights = _select_positive_words(candidates, prev_classifier)
    # Augment with synthetic positives so that a toxic word is still detected with any character inserted.
    top_positives = positive_weights.index[positive_weights == 1][
        :_MAX_GAPPED_POSITIVES
    ]
    gapped = [
        f"{word[:i]}\x01{word[i:]}"
        for word in top_positives
        for i in range(1, len(word))
    ]
    clean_words = pa.array(negatives.keys(), pa.string())
    ranked_negatives = clean_words.take(
        np.argsort(-prev_classifier.margins(clean_words), kind="stable")
    ).to_pylist()

    words = [*positive_weights.index, *gapped, *ranked_negatives]
    labels = np.repeat(
        [1, -1], [len(positive_weights) + len(gapped), len(ranked_negatives)]
    )
    # Weight negatives by frequency, since misclassifying a common word causes many false positives.
    negative_weights = np.sqrt([min(negatives[word], 100) for word in ranked_negatives])
    costs = _MISCLASSIFICATION_COST * np.concatenate(
        [positive_weights, np.full(len(gapped), _GAPPED_WEIGHT), negative_weights]
    )
    landmark_words = [
        *[*positive_weights.index, *gapped][: landmarks // 3],
        *ranked_negatives,
    ][:landmarks]
    return fit_classifier(pa.array(words), labels, costs, pa.array(landmark_words))


def _select_positive_words(
    candidates: pd.DataFrame, classifier: WordClassifier
) -> pd.Series:
    """Return sample weights (at most 1) indexed by the words to treat as toxic, in descending order of evidence."""
    encoded = pa.array(candidates["word"]).dictionary_encode()
    margin = classifier.margins(encoded.dictionary)[encoded.indices.to_numpy()]
    score = candidates["evidence"] + _STRONG_LOG_ODDS * margin
    is_witness = candidates.index.isin(score.groupby(candidates["toxic_id"]).idxmax())
    # A non-witness with strong evidence qualifies if it has a positive margin or co-occurs with enough distinct witnesses.
    witness_word = candidates["toxic_id"].map(
        candidates[is_witness].set_index("toxic_id")["word"]
    )
    has_diverse_contexts = (
        witness_word.groupby(candidates["word"]).transform("nunique")
        >= _MIN_CONTEXT_WORDS
    )
    is_confirmed = (candidates["evidence"] >= _STRONG_LOG_ODDS) & (
        has_diverse_contexts | (margin > 0)
    )

    # Weak evidence is sufficient when a text has few other candidates.
    candidate_counts = candidates.groupby("toxic_id")["word"].transform("size")
    weights = np.maximum(
        np.exp(candidates["evidence"].clip(upper=_STRONG_LOG_ODDS) - _STRONG_LOG_ODDS),
        1 / candidate_counts**2,
    )
    positives = (
        candidates.assign(trust=weights)[is_witness | is_confirmed]
        .groupby("word")[["evidence", "trust"]]
        .max()
    )
    return positives.nlargest(_MAX_POSITIVE_WORDS, "evidence")["trust"]


def _mine_hard_negatives(
    clean_words: DataFrame, classifier: WordClassifier
) -> dict[str, int]:
    """Return the clean words with the largest margins, mapped to their document frequency in clean texts."""
    repartitioned = clean_words.repartition(
        clean_words.sparkSession.sparkContext.defaultParallelism
    )
    scored = repartitioned.mapInArrow(
        partial(_with_margins, classifier), "word string, clean long, margin double"
    )
    return {
        row.word: row.clean
        for row in scored.orderBy(F.desc("margin"), "word").take(_NEGATIVES_PER_ROUND)
    }


def _with_margins(
    classifier: WordClassifier, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column("margin", pa.array(classifier.margins(batch["word"])))
