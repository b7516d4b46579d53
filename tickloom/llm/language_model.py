"""Score documents with a hidden Markov language model trained by Baum-Welch on the full training corpus.

Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. The hidden states
emit *symbols*: each frequent token has a dedicated symbol, and the rest are bucketed into shared symbols by
their leading bytes. Within a shared symbol, a token's probability is proportional to its count, with a
pseudocount of 0.1 for unknown tokens. This bounds the size of the model's matrices, while the token count
table covers the full vocabulary and stays distributed.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tickloom.llm import arrays
from tickloom.llm.hidden_markov import HiddenMarkovModel, seed_counts
from tickloom.llm.steps import materialize, select_texts

END_TOKEN = " "
_SMOOTHING = 0.1
_SHARED_SYMBOLS = 509
_MIN_DEDICATED_SYMBOL_COUNT = 3
_MAX_LEXICON_BYTES = 64
_BANDS_PER_DOUBLING = 8
_SEGMENT_TOKENS = 256
_BLOCK_TOKENS = 1 << 18
_BATCH_BYTES = 6 << 20

_SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, base_logs double, model_logs double, rare array<string>"


@dataclass(frozen=True)
class Lexicon:
    """The most frequent tokens, sorted by descending count. The first ``own_symbols`` have dedicated symbols."""

    tokens: pa.Array
    counts: np.ndarray
    own_symbols: int

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. Tokens missing from the lexicon have a count of 0."""
        ranks = pc.index_in(tokens, self.tokens).fill_null(len(self.tokens)).to_numpy()
        data, offsets = arrays.flatten_strings(tokens)
        prefixes = sum(
            data[np.minimum(offsets[:-1] + i, offsets[1:] - 1)].astype(np.int64)
            << 8 * i
            for i in range(3)
        )
        symbols = np.where(
            ranks < self.own_symbols,
            ranks,
            self.own_symbols + prefixes % _SHARED_SYMBOLS,
        )
        return symbols, np.append(self.counts, 0)[ranks]


@dataclass(frozen=True)
class LanguageModel:
    token_counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    lexicon: Lexicon
    symbol_mass: np.ndarray
    chain: HiddenMarkovModel


def fit_language_model(
    documents: DataFrame,
    n_states: int = 16,
    iterations: int = 4,
    max_symbols: int = 1 << 14,
    max_broadcast_tokens: int = 1 << 18,
) -> LanguageModel:
    """Train on all tokens of all rows. A null text yields only an end token, and duplicate rows all count.

    In each iteration, tasks compute partial sums of the expected counts, which Spark then aggregates.
    Texts are processed in consecutive 256-token segments to bound memory usage. ``max_symbols`` and
    ``max_broadcast_tokens`` limit the data sent to every task; counts of rarer tokens are joined instead.
    """
    texts = select_texts(documents).select("text")
    partial_counts = texts.mapInArrow(_count_tokens, "token string, count long")
    token_counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    frequency_bands = token_counts.groupBy(
        F.floor(_BANDS_PER_DOUBLING * F.log2("count"))
    ).agg(
        F.min("count").alias("lowest"),
        F.count("*").alias("distinct"),
        F.sum("count").alias("running"),
    )
    histogram = sorted(frequency_bands.collect(), reverse=True)
    lexicon = _build_lexicon(token_counts, histogram, max_symbols, max_broadcast_tokens)

    n_symbols = lexicon.own_symbols + _SHARED_SYMBOLS
    shape = (n_symbols + n_states + 1, n_states)
    segments = materialize(
        texts.mapInArrow(
            partial(_encode_segments, lexicon), "symbols binary, lengths binary"
        )
    )
    expected_counts = _sum_expected_counts(
        segments, partial(seed_counts, n_states, n_symbols), shape
    )
    symbol_mass = expected_counts[:n_symbols].sum(axis=1) + _SMOOTHING * (
        np.arange(n_symbols) >= lexicon.own_symbols
    )
    for _ in range(iterations):
        current_hmm = HiddenMarkovModel.from_counts(
            expected_counts
        ).in_single_precision()
        expected_counts = _sum_expected_counts(
            segments, current_hmm.expected_counts, shape
        )
    chain = HiddenMarkovModel.from_counts(expected_counts)
    train_tokens = sum(band.running for band in histogram)
    distinct_tokens = sum(band.distinct for band in histogram)
    return LanguageModel(
        token_counts, train_tokens, distinct_tokens, lexicon, symbol_mass, chain
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, base_score, score`` for every input row, even with null or duplicate ids.

    ``score`` is the log10 probability of the full text under the model. ``base_score`` is the same under a
    unigram model with add-0.1 smoothing, and ``n_known`` is the number of tokens seen in training.
    Null texts are treated as empty.
    """
    scorer = partial(_score_batches, model.lexicon, model.symbol_mass, model.chain)
    scored = materialize(
        select_texts(documents)
        .mapInArrow(scorer, _SCORES_SCHEMA)
        .withColumn("row", F.monotonically_increasing_id())
    )
    # Tokens outside the lexicon were scored as unknown. Join their training counts to correct the scores.
    rare_counts = scored.select("row", F.explode("rare").alias("token")).join(
        model.token_counts.hint("merge"), "token"
    )
    corrections = rare_counts.groupBy("row").agg(
        F.count("*").alias("known_gain"),
        F.sum(F.log10(F.col("count") / _SMOOTHING + 1)).alias("base_gain"),
        F.sum(F.log10(F.col("count") / _SMOOTHING)).alias("model_gain"),
    )
    log_normalizer = math.log10(
        model.train_tokens + _SMOOTHING * (model.distinct_tokens + 1)
    )
    corrected = scored.join(corrections, "row", "left").fillna(
        0, ["known_gain", "base_gain", "model_gain"]
    )
    return corrected.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.col("known_gain")).alias("n_known"),
        (
            F.col("base_logs") + F.col("base_gain") - F.col("n_tokens") * log_normalizer
        ).alias("base_score"),
        (F.col("model_logs") + F.col("model_gain")).alias("score"),
    )


def _build_lexicon(
    token_counts: DataFrame, histogram: list[Row], max_symbols: int, max_tokens: int
) -> Lexicon:
    """Select the highest frequency bands that fit in ``max_tokens``, avoiding a sort of the full vocabulary."""
    cumulative_sizes = accumulate(band.distinct for band in histogram)
    cutoffs = [
        band.lowest
        for band, size in zip(histogram, cumulative_sizes, strict=True)
        if size <= max_tokens
    ]
    is_frequent = (F.col("count") >= min(cutoffs, default=math.inf)) & (
        F.octet_length("token") <= _MAX_LEXICON_BYTES
    )
    frequent = (
        token_counts.filter(is_frequent)
        .toArrow()
        .sort_by([("count", "descending"), ("token", "ascending")])
    )
    counts = frequent["count"].to_numpy()
    return Lexicon(
        frequent["token"].combine_chunks(),
        counts,
        min(max_symbols, int((counts >= _MIN_DEDICATED_SYMBOL_COUNT).sum())),
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    words, word_indices, offsets = arrays.split_words(texts)
    tokens = pa.concat_arrays([words, pa.array([END_TOKEN], words.type)])
    return (
        tokens,
        np.insert(word_indices, offsets[1:], len(words)),
        offsets + np.arange(len(offsets)),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        tokens, token_indices, _ = _tokenize(batch["text"])
        yield pa.record_batch({"token": tokens, "count": np.bincount(token_indices)})


def _encode_segments(
    lexicon: Lexicon, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode texts as symbol sequences, packed into rows of about a thousand segments."""
    for batch in arrays.split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        tokens, token_indices, offsets = _tokenize(batch["text"])
        symbols = lexicon.look_up(tokens)[0].astype(np.int32)[token_indices]
        segment_offsets = np.append(
            np.flatnonzero(arrays.ranges(0, np.diff(offsets)) % _SEGMENT_TOKENS == 0),
            len(symbols),
        )
        block_offsets = arrays.run_offsets(segment_offsets[:-1] // _BLOCK_TOKENS)
        lengths = arrays.binary_array(np.diff(segment_offsets), block_offsets)
        yield pa.record_batch(
            {
                "symbols": arrays.binary_array(symbols, segment_offsets[block_offsets]),
                "lengths": lengths,
            }
        )


def _sum_expected_counts(
    segments: DataFrame, count_fn: Callable[..., np.ndarray], shape: tuple[int, int]
) -> np.ndarray:
    columns = [f"state_{state}" for state in range(shape[1])]

    def sum_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for symbols, lengths in zip(
                batch["symbols"], batch["lengths"], strict=True
            ):
                offsets = arrays.lengths_to_offsets(
                    np.frombuffer(lengths.as_py(), np.int64)
                )
                total += count_fn(
                    np.frombuffer(symbols.as_py(), np.int32).astype(np.int64), offsets
                )
        nonzero_rows = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch([nonzero_rows, *total[nonzero_rows].T], ["row", *columns])

    partial_sums = segments.mapInArrow(
        sum_partition_counts,
        ", ".join(["row long", *(f"{name} double" for name in columns)]),
    )
    sums = partial_sums.groupBy("row").sum(*columns).toArrow()
    counts = np.zeros(shape)
    counts[sums["row"].to_numpy()] = np.column_stack(
        [column.to_numpy() for column in sums.columns[1:]]
    )
    return counts


def _score_batches(
    lexicon: Lexicon,
    symbol_mass: np.ndarray,
    chain: HiddenMarkovModel,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        tokens, token_indices, offsets = _tokenize(batch["text"])
        symbols, counts = lexicon.look_up(tokens)
        token_log_probs = np.log10(counts.clip(min=_SMOOTHING) / symbol_mass[symbols])
        rare_positions = np.flatnonzero((counts == 0)[token_indices])
        rare_offsets = np.searchsorted(rare_positions, offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_known": np.diff(offsets - rare_offsets),
                "base_logs": np.add.reduceat(
                    np.log10(counts + _SMOOTHING)[token_indices], offsets[:-1]
                ),
                "model_logs": chain.log10_likelihoods(symbols[token_indices], offsets)
                + np.add.reduceat(token_log_probs[token_indices], offsets[:-1]),
                "rare": arrays.list_array(
                    tokens.take(token_indices[rare_positions]), rare_offsets
                ),
            }
        )
