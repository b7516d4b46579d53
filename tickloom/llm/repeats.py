"""Exact substring deduplication using maximal repeats.

A corpus-wide suffix array would shuffle every byte many times, so it is built in independent partitions:

1. Pack texts into blocks and split them into fragments, such that identical windows share an anchor.
2. Count the anchors. Only fragments with a recurring anchor can contain a repeat, so only those are shuffled.
3. Build an enhanced suffix array over each anchor's distinct fragments. Its interval tree gives the maximal repeats.
4. Join the occurrences of each repeat back to their blocks.

A repeat is maximal only within its fragments, so a long passage is found as a chain of overlapping repeats, which
are merged afterwards. This bounds the depth of the tree; otherwise, the number of occurrences in a group of
near-duplicates would grow cubically.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm import arrays
from tickloom.llm.anchors import ANCHOR_BYTES, Fragments, find_fragments, hash_strings
from tickloom.llm.steps import materialize, select_texts
from tickloom.llm.suffix_array import Repeats, maximal_repeats
from tickloom.operators.keyed import skew_join_aggregate, union_batches
from tickloom.session import get_task_count

_BLOCK_BYTES = 1 << 20
_BUCKET_BYTES = 16 << 20
_FRAGMENTS_PER_CHUNK = 4096
_MAX_WINDOW = 1024
# Anchors are bit-packed for the shuffle: the hash in the high bits and a saturating count in the low bits.
_COUNT_BITS = 14
_MAX_COUNT = (1 << _COUNT_BITS) - 1

_FRAGMENTS_SCHEMA = (
    "anchor long, bytes binary, first_doc_id long, copies long, block long,"
    " places array<struct<doc_id long, row int, start int>>"
)
_MEMBERS_SCHEMA = (
    "anchor long, bytes binary,"
    " repeats array<struct<number int, skip int, length int, occurrences long, first_doc_id long>>,"
    " covers array<struct<skip int, length int, first_doc_id long>>"
)
_CLEANED_SCHEMA = (
    "doc_id long, n_bytes long, kept binary, spans array<struct<start long, end long>>"
)


@dataclass(frozen=True)
class RepeatIndex:
    """The materialized blocks and, for each pass, the recurring fragments and the repeats per distinct fragment."""

    blocks: DataFrame
    passes: list[tuple[DataFrame, DataFrame]]

    def groups(self) -> DataFrame:
        """Return one row per occurrence of each repeated passage, with its ``doc_id``, byte ``start`` and ``length``.

        The rows of a passage share ``repeat_id``, ``occurrences`` and ``first_doc_id``. Overlapping repeats are
        merged while they occur at the same locations, so a passage ends where its set of occurrences changes.
        """
        occurrences = union_batches(*self._placed("repeats")).withColumn(
            "repeat_id", F.struct("anchor", "number")
        )
        origins = occurrences.groupBy("repeat_id").agg(F.min("start").alias("origin"))
        intervals = (
            skew_join_aggregate(occurrences, origins, ["repeat_id"])
            .groupBy(
                "repeat_id", "origin", (F.col("origin") + F.col("length")).alias("end")
            )
            .agg(
                F.bit_xor(
                    F.xxhash64("block", "row", F.col("start") - F.col("origin"))
                ).alias("pattern")
            )
        )
        pattern_window = Window.partitionBy("pattern").orderBy("origin")
        prev_max_end = F.max("end").over(
            pattern_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        passages = (
            intervals.withColumn("follows_gap", F.col("origin") > prev_max_end)
            .withColumn("passage", F.count_if("follows_gap").over(pattern_window))
            .groupBy("pattern", "passage")
            .agg(
                F.min_by("repeat_id", "origin").alias("repeat_id"),
                (F.max("end") - F.min("origin")).alias("length"),
            )
        )
        merged = occurrences.drop("length").join(passages, "repeat_id")
        return merged.select(
            "repeat_id", "occurrences", "first_doc_id", "doc_id", "start", "length"
        )

    def remove_later_copies(self) -> DataFrame:
        """Remove every byte covered by a repeat that also occurs in a document with a smaller id.

        Returns one row per input row: ``doc_id, n_bytes``, the ``kept`` bytes, and the maximal removed ``spans``.
        A span boundary can split a multi-byte character. Rows with the same id are not deduplicated against each
        other, and a row with a null id is never modified and never causes removals from other rows.
        """
        duplicate_spans = [
            materialize(
                spans.filter(F.col("doc_id") > F.col("first_doc_id")).select(
                    "block", "row", "start", "length"
                )
            )
            for spans in self._placed("covers")
        ]
        by_block = (
            union_batches(*duplicate_spans)
            .repartition(get_task_count(self.blocks.sparkSession), "block")
            .groupBy("block")
        )
        removals = by_block.agg(
            F.collect_list(F.struct("row", "start", "length")).alias("cuts")
        )
        return self.blocks.join(removals.hint("merge"), "block", "left").mapInArrow(
            _remove_spans_from_blocks, _CLEANED_SCHEMA
        )

    def _placed(self, array_col: str) -> Iterator[DataFrame]:
        """Yield a DataFrame per pass, with each distinct fragment's ``array_col`` exploded at every corpus location."""
        for fragments, fragment_repeats in self.passes:
            locations = fragments.select(
                "anchor", F.xxhash64("bytes").alias("fragment"), "block", "places"
            )
            joined = locations.join(
                fragment_repeats.hint("merge"), ["anchor", "fragment"]
            )
            exploded = joined.select(
                "anchor", "block", "places", F.inline(array_col)
            ).select("*", F.inline("places"))
            yield exploded.withColumn("start", F.col("start") + F.col("skip"))


def find_repeats(
    documents: DataFrame,
    min_length: int = 50,
    hot_count: int = _MAX_COUNT,
    num_passes: int = 3,
) -> RepeatIndex:
    """Find all substrings of at least ``min_length`` bytes that occur more than once.

    Repeats never cross document boundaries, and null text is treated as empty. To limit skew, an anchor that
    occurs at least ``hot_count`` times is split: each of its windows is partitioned by its own hash.
    Duplicates within a block are shuffled as one row, so no suffix array grows with the corpus. Anchors are
    processed in ``num_passes`` shards, so that only one shard's shuffle files are on disk at a time.
    """
    if (
        not ANCHOR_BYTES <= min_length <= _MAX_WINDOW
        or not 2 <= hot_count <= _MAX_COUNT
    ):
        raise ValueError(
            f"min_length must be {ANCHOR_BYTES} to {_MAX_WINDOW}, and hot_count 2 to {_MAX_COUNT}"
        )
    num_partitions = get_task_count(documents.sparkSession)
    packed = select_texts(documents).mapInArrow(
        _pack_blocks, "doc_ids array<long>, offsets array<long>, size long, data binary"
    )
    blocks = materialize(packed.withColumn("block", F.monotonically_increasing_id()))

    buckets = max(
        2 * num_partitions, (blocks.agg(F.sum("size")).first()[0] or 0) // _BUCKET_BYTES
    )
    bucketed = blocks.mapInArrow(
        partial(_partition_anchors, min_length, buckets),
        "bucket long, block long, anchors binary",
    )
    by_bucket = bucketed.repartition(num_partitions, "bucket").groupBy("bucket")
    anchor_counts = materialize(
        by_bucket.applyInArrow(_find_recurring_anchors, "block long, anchors binary")
    )
    recurring = (
        anchor_counts.repartition(num_partitions, "block")
        .groupBy("block")
        .agg(F.collect_list("anchors").alias("anchors"))
    )
    extract_fragments = partial(_find_recurring_fragments, min_length, hot_count)
    fragments = materialize(
        blocks.join(recurring.hint("merge"), "block").mapInArrow(
            extract_fragments, _FRAGMENTS_SCHEMA
        )
    )

    shards = [
        fragments.filter(F.pmod("anchor", F.lit(num_passes)) == shard_id)
        for shard_id in range(num_passes)
    ]
    return RepeatIndex(
        blocks,
        [
            (shard, _repeats_by_fragment(shard, min_length, num_partitions))
            for shard in shards
        ],
    )


def _repeats_by_fragment(
    fragments: DataFrame, min_length: int, num_partitions: int
) -> DataFrame:
    sorted_fragments = (
        fragments.drop("block", "places")
        .repartition(num_partitions, "anchor")
        .sortWithinPartitions("anchor", "bytes")
    )
    fragment_repeats = sorted_fragments.mapInArrow(
        partial(_find_repeats_per_anchor, min_length), _MEMBERS_SCHEMA
    )
    return materialize(
        fragment_repeats.withColumn("fragment", F.xxhash64("bytes")).drop("bytes")
    )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_bytes(batches, "text", _BLOCK_BYTES):
        data, offsets = arrays.flatten_strings(batch["text"])
        doc_ids = arrays.list_array(batch["doc_id"], np.array([0, len(batch)]))
        compressed = pa.compress(data, "zstd", asbytes=True)
        yield pa.record_batch(
            {
                "doc_ids": doc_ids,
                "offsets": [offsets],
                "size": [len(data)],
                "data": [compressed],
            }
        )


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructScalar, np.ndarray, np.ndarray]]:
    for batch in batches:
        for block in batch.to_struct_array():
            data = pa.decompress(
                block["data"].as_buffer(), block["size"].as_py(), "zstd", asbytes=True
            )
            yield block, np.frombuffer(data, np.uint8), block[
                "offsets"
            ].values.to_numpy()


def _partition_anchors(
    window: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each block's distinct anchors and range-partition them by hash, emitting one row per block and bucket."""
    for block, data, offsets in _unpack_blocks(batches):
        anchors = np.sort(find_fragments(data, offsets, window).anchor >> _COUNT_BITS)
        runs = arrays.run_offsets(anchors)
        distinct = anchors[runs[:-1]]
        packed = distinct << _COUNT_BITS | np.diff(runs).clip(max=_MAX_COUNT).astype(
            np.uint64
        )
        bucket = distinct.astype(np.int64) // ((1 << 64 - _COUNT_BITS) // buckets + 1)
        row_offsets = arrays.run_offsets(bucket)
        columns = [
            bucket[row_offsets[:-1]],
            pa.repeat(block["block"], len(row_offsets) - 1),
            arrays.binary_array(packed, row_offsets),
        ]
        yield pa.record_batch(columns, ["bucket", "block", "anchors"])


def _find_recurring_anchors(bucket: pa.Table) -> pa.Table:
    """Return each block's anchors that occur more than once in the corpus, with their total counts over all blocks."""
    data, offsets = arrays.flatten_strings(bucket["anchors"].combine_chunks())
    packed = data.copy().view(np.uint64)
    order = np.argsort(packed)
    runs = arrays.run_offsets(packed[order] >> _COUNT_BITS)
    totals = np.empty_like(packed)
    totals[order] = np.repeat(
        np.add.reduceat(packed[order] & _MAX_COUNT, runs[:-1]), np.diff(runs)
    )
    recurring_indices = np.flatnonzero(totals > 1)
    recurring = packed[recurring_indices] >> _COUNT_BITS << _COUNT_BITS | totals[
        recurring_indices
    ].clip(max=_MAX_COUNT)
    row_offsets = np.searchsorted(recurring_indices, offsets // packed.itemsize)
    return pa.table(
        {
            "block": bucket["block"],
            "anchors": arrays.binary_array(recurring, row_offsets),
        }
    ).filter(np.diff(row_offsets) > 0)


def _find_recurring_fragments(
    window: int, hot_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit a row for each of a block's distinct fragments with a recurring anchor, with its locations in the block."""
    for block, data, offsets in _unpack_blocks(batches):
        recurring = np.sort(
            np.frombuffer(b"".join(block["anchors"].as_py()), np.uint64)
        )
        fragments = find_fragments(data, offsets, window)
        keys = fragments.anchor >> _COUNT_BITS
        candidates = recurring[
            np.searchsorted(recurring, keys << _COUNT_BITS).clip(max=len(recurring) - 1)
        ]
        counts = np.where(candidates >> _COUNT_BITS == keys, candidates & _MAX_COUNT, 0)

        is_hot = counts >= hot_count
        hot_window_starts = arrays.ranges(
            fragments.start[is_hot], fragments.windows[is_hot]
        )
        for selected in (
            Fragments(*(values[(counts > 1) & ~is_hot] for values in fragments)),
            Fragments(
                hot_window_starts,
                np.ones_like(hot_window_starts),
                hash_strings(data, hot_window_starts, window),
            ),
        ):
            for rows in arrays.slice_by_size(
                selected.windows + window, 8 * _BLOCK_BYTES
            ):
                yield _deduplicate_fragments(
                    block,
                    data,
                    offsets,
                    Fragments(*(values[rows] for values in selected)),
                    window,
                )


def _deduplicate_fragments(
    block: pa.StructScalar,
    data: np.ndarray,
    offsets: np.ndarray,
    fragments: Fragments,
    window: int,
) -> pa.RecordBatch:
    spans = pa.ListViewArray.from_arrays(
        fragments.start, fragments.windows + window - 1, pa.array(data)
    )
    texts = arrays.binary_array(
        spans.flatten().to_numpy(),
        arrays.lengths_to_offsets(fragments.windows + window - 1),
    )
    encoded = texts.dictionary_encode()
    order = np.argsort(encoded.indices.to_numpy(), kind="stable")
    runs = arrays.run_offsets(encoded.indices.to_numpy()[order])
    starts = fragments.start[order]
    rows = np.searchsorted(offsets, starts, "right") - 1
    doc_ids = block["doc_ids"].values.take(rows)
    locations = {
        "doc_id": doc_ids,
        "row": rows.astype(np.int32),
        "start": (starts - offsets[rows]).astype(np.int32),
    }
    return pa.record_batch(
        {
            "anchor": fragments.anchor[order[runs[:-1]]].view(np.int64),
            "bytes": encoded.dictionary,
            "first_doc_id": _min_id_per_row(doc_ids, runs),
            "copies": np.diff(runs),
            "block": pa.repeat(block["block"], len(runs) - 1),
            "places": arrays.list_array(
                pa.record_batch(locations).to_struct_array(), runs
            ),
        }
    )


def _min_id_per_row(ids: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Return the minimum id in each row, or null if all of the row's ids are null."""
    min_ids = np.minimum.reduceat(
        ids.fill_null(np.iinfo(np.int64).max).to_numpy(), offsets[:-1]
    )
    return pa.array(
        min_ids,
        mask=np.logical_and.reduceat(
            ids.is_null().to_numpy(zero_copy_only=False), offsets[:-1]
        ),
    )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge adjacent duplicates in a sorted stream of fragments, and rebatch so that no anchor spans two batches."""
    pending = []
    for batch in batches:
        for start in range(0, len(batch), _FRAGMENTS_PER_CHUNK):
            chunk = pa.concat_batches(
                [*pending, batch[start : start + _FRAGMENTS_PER_CHUNK]]
            )
            runs = arrays.run_offsets(
                chunk["bytes"].dictionary_encode().indices.to_numpy()
            )
            merged = (
                chunk.select(["anchor", "bytes"])
                .take(runs[:-1])
                .append_column(
                    "first_doc_id", _min_id_per_row(chunk["first_doc_id"], runs)
                )
                .append_column(
                    "copies",
                    pa.array(np.add.reduceat(chunk["copies"].to_numpy(), runs[:-1])),
                )
            )
            last_anchor_start = arrays.run_offsets(merged["anchor"].to_numpy())[-2]
            pending = [merged[last_anchor_start:]]
            if last_anchor_start:
                yield merged[:last_anchor_start]
    yield from pending


def _find_repeats_per_anchor(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find the maximal repeats in each distinct fragment, numbering them within their anchor."""
    for fragments in _rebatch_by_anchor(batches):
        anchors = fragments["anchor"].to_numpy()
        copies = fragments["copies"].to_numpy()
        repeats = maximal_repeats(
            *arrays.flatten_strings(fragments["bytes"]), anchors, copies, min_length
        )
        repeat_anchors = anchors[repeats.string[repeats.offsets[:-1]]]
        anchor_order = np.argsort(repeat_anchors, kind="stable")
        repeat_numbers = np.empty(len(anchor_order), np.int32)
        repeat_numbers[anchor_order] = arrays.ranges(
            0, np.diff(arrays.run_offsets(repeat_anchors[anchor_order]))
        )

        order = np.argsort(repeats.string, kind="stable")
        repeat_indices = arrays.offsets_to_row_indices(repeats.offsets)[order]
        runs = arrays.run_offsets(repeats.string[order])
        first_doc_ids = _min_id_per_row(
            fragments["first_doc_id"].take(repeats.string), repeats.offsets
        )
        repeat_fields = {
            "number": repeat_numbers[repeat_indices],
            "skip": repeats.start[order].astype(np.int32),
            "length": repeats.length[repeat_indices].astype(np.int32),
            "occurrences": np.add.reduceat(
                copies[repeats.string], repeats.offsets[:-1]
            )[repeat_indices],
            "first_doc_id": first_doc_ids.take(repeat_indices),
        }
        fragment_indices = repeats.string[order[runs[:-1]]]
        yield (
            fragments.select(["anchor", "bytes"])
            .take(fragment_indices)
            .append_column(
                "repeats",
                arrays.list_array(
                    pa.record_batch(repeat_fields).to_struct_array(), runs
                ),
            )
            .append_column(
                "covers",
                _flatten_repeat_spans(
                    repeats, first_doc_ids, len(fragments), min_length
                ).take(fragment_indices),
            )
        )


def _flatten_repeat_spans(
    repeats: Repeats, first_doc_ids: pa.Array, num_fragments: int, min_length: int
) -> pa.ListArray:
    """Flatten each fragment's nested repeats into spans of consecutive windows with the same ``first_doc_id``."""
    sentinel = np.iinfo(np.int64).max
    stride = min_length - ANCHOR_BYTES + 2
    repeat_indices = arrays.offsets_to_row_indices(repeats.offsets)
    window_counts = repeats.length[repeat_indices] - min_length + 1
    min_doc_ids = np.full(num_fragments * stride, sentinel)
    candidate_ids = np.repeat(
        first_doc_ids.fill_null(sentinel).to_numpy()[repeat_indices], window_counts
    )
    np.minimum.at(
        min_doc_ids,
        arrays.ranges(repeats.string * stride + repeats.start, window_counts),
        candidate_ids,
    )

    runs = arrays.run_offsets(min_doc_ids)
    has_doc_id = min_doc_ids[runs[:-1]] != sentinel
    starts = runs[:-1][has_doc_id]
    lengths = np.diff(runs)[has_doc_id] + min_length - 1
    relative_starts = (starts % stride).astype(np.int32)
    fields = {
        "skip": relative_starts,
        "length": lengths.astype(np.int32),
        "first_doc_id": min_doc_ids[starts],
    }
    spans = pa.record_batch(fields).to_struct_array()
    return arrays.list_array(
        spans, np.searchsorted(starts, np.arange(num_fragments + 1) * stride)
    )


def _remove_spans_from_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block, data, offsets in _unpack_blocks(batches):
        coverage_deltas = np.zeros(len(data) + 1, np.int32)
        if block["cuts"].is_valid:
            rows, starts, lengths = (
                column.to_numpy() for column in block["cuts"].values.flatten()
            )
            np.add.at(coverage_deltas, offsets[rows] + starts, np.int32(1))
            np.add.at(coverage_deltas, offsets[rows] + starts + lengths, np.int32(-1))
        is_removed = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0

        boundaries = np.union1d(arrays.run_offsets(is_removed), offsets)
        is_removed_span = is_removed[boundaries[:-1]]
        starts = boundaries[:-1][is_removed_span]
        ends = boundaries[1:][is_removed_span]
        span_offsets = np.searchsorted(starts, offsets)
        doc_starts = offsets[arrays.offsets_to_row_indices(span_offsets)]
        spans = pc.make_struct(
            starts - doc_starts, ends - doc_starts, field_names=["start", "end"]
        )
        kept_offsets = offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets]
        yield pa.record_batch(
            {
                "doc_id": block["doc_ids"].values,
                "n_bytes": np.diff(offsets),
                "kept": arrays.binary_array(data[~is_removed], kept_offsets),
                "spans": arrays.list_array(spans, span_offsets),
            }
        )
