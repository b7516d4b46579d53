"""Shuffle-free SentencePiece encoding and decoding of DataFrames.

Words repeat often, so each task segments only the distinct words missing from its cache, then maps their ids
back to every occurrence with vectorized operations. The ``sentencepiece`` package is used only for normalization.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm import arrays
from tickloom.llm.piece_lattice import WORD_BOUNDARY_MARKER, Lattice, Vocabulary
from tickloom.llm.steps import select_texts

_BATCH_BYTES = 2 << 20
_BATCH_IDS = 1 << 20
_MAX_CACHE_BYTES = 16 << 20


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(
    documents: DataFrame, model_path: str, verify: bool = False
) -> DataFrame:
    """Return ``doc_id, token_ids, n_tokens`` for every input row, with ids matching SentencePiece's output.

    Null and empty texts produce no ids. ``verify`` decodes the ids and adds a ``round_trip`` column, which is
    false when encoding is lossy, for example if the text contains a literal word boundary marker. The model
    file only needs to be readable on the driver.
    """
    model = Path(model_path).read_bytes()
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (model, vars(Vocabulary.parse(model)))
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(**broadcast_model.value[1])
        encoder = _Encoder(broadcast_model.value[0], vocabulary)
        decoder = _Decoder(vocabulary)
        for batch in arrays.split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            ids = encoder.encode(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "token_ids": ids,
                "n_tokens": ids.value_lengths().cast(pa.int64()),
            }
            if verify:
                columns["round_trip"] = pc.equal(
                    decoder.decode(ids), batch["text"].cast(pa.binary())
                )
            yield pa.record_batch(columns)

    schema = "doc_id long, token_ids array<int>, n_tokens long" + (
        ", round_trip boolean" if verify else ""
    )
    return (
        select_texts(documents)
        .withColumn("text", F.make_valid_utf8("text"))
        .mapInArrow(encode_batches, schema)
    )


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row of ``doc_id, token_ids`` into ``doc_id, text``.

    A null list decodes to an empty string, and control ids are skipped. Null and out-of-vocabulary ids
    decode to the unknown piece, and byte pieces that form invalid UTF-8 decode to U+FFFD.
    """
    broadcast_vocabulary = encoded.sparkSession.sparkContext.broadcast(
        vars(Vocabulary.parse(Path(model_path).read_bytes()))
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _Decoder(Vocabulary(**broadcast_vocabulary.value))
        for batch in batches:
            for rows in arrays.slice_by_size(
                batch["token_ids"].value_lengths().fill_null(0).to_numpy(), _BATCH_IDS
            ):
                texts = decoder.decode(batch["token_ids"][rows])
                yield pa.record_batch({"doc_id": batch["doc_id"][rows], "text": texts})

    ids = encoded.select(
        F.col("doc_id").cast("long"), F.col("token_ids").cast("array<int>")
    )
    decoded = ids.mapInArrow(decode_batches, "doc_id long, text binary")
    return decoded.withColumn("text", F.make_valid_utf8(F.col("text").cast("string")))


class _Encoder:
    def __init__(self, model: bytes, vocabulary: Vocabulary):
        self._normalizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._lattice = Lattice(vocabulary)
        self._splits_lines = bool(vocabulary.byte_ids) and not any(
            "\n" in piece for piece in vocabulary.ids
        )
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, word_offsets = self._marked_words(texts)
        dictionary_array = words.dictionary_encode()
        ids, id_offsets = arrays.flatten_lists(
            self._ids_of(dictionary_array.dictionary).take(dictionary_array.indices)
        )
        return arrays.list_array(ids, id_offsets[word_offsets])

    def _marked_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalize texts and split them at boundaries that no piece can span.

        Splits before each run of word boundary markers, and after each newline if the model has byte fallback
        and no piece contains a newline.
        """
        normalized = [
            self._normalizer.normalize(text).replace(WORD_BOUNDARY_MARKER, " ")
            for text in texts.to_pylist()
        ]
        data, offsets = arrays.flatten_strings(pa.array(normalized, pa.string()))
        is_marker = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_marker[1:] & ~is_marker[:-1]
        if self._splits_lines:
            is_boundary[1:] |= data == ord("\n")
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return arrays.binary_array(data, boundaries).view(pa.string()), np.searchsorted(
            boundaries, offsets
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        cache_indices = np.full(len(words), -1)
        word_indices = pc.index_in(self._words, words)
        cache_indices[word_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            word_indices.is_valid()
        ).to_numpy()
        is_new = cache_indices < 0
        cache_indices[is_new] = len(self._words) + np.arange(is_new.sum())

        new_words = words.filter(is_new)
        new_word_list = new_words.to_pylist()
        ids_by_word = dict(self._lattice.encode(new_word_list))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays(
            [
                self._ids,
                pa.array([ids_by_word[word] for word in new_word_list], self._ids.type),
            ]
        )
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )


class _Decoder:
    def __init__(self, vocabulary: Vocabulary):
        self._surfaces = pa.array(vocabulary.surfaces, pa.binary())
        self._unknown_id = vocabulary.unknown_id
        self._has_added_mark = np.zeros(len(vocabulary.surfaces), bool)
        word_start_ids = [
            piece_id
            for piece, piece_id in vocabulary.ids.items()
            if piece.startswith(" ")
        ]
        self._has_added_mark[word_start_ids] = vocabulary.adds_leading_mark

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        ids, id_offsets = arrays.flatten_lists(token_ids)
        ids = ids.fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        data, piece_offsets = arrays.flatten_strings(self._surfaces.take(ids))
        offsets = piece_offsets[id_offsets]
        texts = arrays.binary_array(data, offsets)

        # Strip the dummy prefix added during encoding, which is on each text's first non-empty piece.
        has_dummy_prefix = np.diff(offsets) > 0
        first_pieces = (
            np.searchsorted(piece_offsets, offsets[:-1][has_dummy_prefix], "right") - 1
        )
        has_dummy_prefix[has_dummy_prefix] = self._has_added_mark[ids[first_pieces]]
        return pc.if_else(
            has_dummy_prefix, pc.binary_replace_slice(texts, 0, 1, b""), texts
        )
