"""Near-duplicate detection by a multi-index Hamming join on b-bit MinHash signatures (Norouzi et al., 2012).

If two signatures within Hamming distance r are split into r // 2 + 1 chunks, at least one chunk differs in at
most one position. Each chunk is therefore indexed once per position, with that position omitted, so every
pair within the radius shares at least one join key. These candidate pairs connect documents into clusters,
and edges within each cluster are verified against the full shingle sets.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm import arrays, minhash
from tickloom.llm.linking import connected_components, build_spanning_edges
from tickloom.llm.steps import (
    broadcast_if_small,
    select_keyed_rows,
    select_keyed_texts,
    materialize,
)
from tickloom.session import get_task_count

_BATCH_BYTES = 2 << 20


def near_duplicate_groups(
    documents: DataFrame,
    threshold: float = 0.8,
    words_per_shingle: int = 5,
    miss_probability: float = 1e-6,
    block_size: int = 1024,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` (the smallest reachable id) and ``kept`` for every input row.

    Texts are split on ASCII whitespace and A-Z is lowercased. Documents are linked if the Jaccard similarity
    of their shingle sets is at least ``threshold``. ``miss_probability`` sets the Hamming radius by bounding the
    false negative rate for a pair exactly at the threshold. A text shorter than a shingle yields one shingle.
    Rows with no words or a null id are never linked. Rows with the same id share their edges.
    """
    radius = minhash.hamming_radius(threshold, miss_probability)
    if not 0 < threshold <= 1 or radius >= minhash.SIGNATURE_LENGTH:
        raise ValueError(f"signatures cannot index a threshold of {threshold}")
    texts = select_keyed_texts(documents)
    schema = "key struct<doc_id long, text_hash long>, n_shingles long, digest binary, payload binary"
    signatures = materialize(
        texts.mapInArrow(partial(_compute_signatures, words_per_shingle), schema)
    )

    # Deduplicate identical shingle sets, indexing only the document with the smallest key for each.
    linkable = signatures.filter(
        F.col("key.doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    deduplicated = linkable.groupBy("digest").agg(
        F.min("key").alias("key"), F.min("payload").alias("payload")
    )
    representatives = materialize(deduplicated.withColumn("id", F.col("key.doc_id")))

    lsh_index = build_lsh_index(
        representatives.repartition(get_task_count(documents.sparkSession), "digest"),
        radius,
    )
    colliding_keys = materialize(
        lsh_index.groupBy("group").count().filter(F.col("count") > 1).select("group")
    )
    collisions = lsh_index.drop("payload").join(
        broadcast_if_small(colliding_keys, 96), "group"
    )
    buckets = materialize(
        collisions.join(representatives.select("id", "payload"), "id")
    )
    candidate_components = connected_components(
        build_spanning_edges(
            buckets, partial(minhash.within_radius, radius), block_size
        )
    )

    clusters = candidate_components.select(
        F.explode(F.array("id", "root")).alias("id"), F.col("root").alias("group")
    ).distinct()
    candidate_keys = materialize(
        clusters.join(representatives, "id").select("key", "group", "id")
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidate_keys), "key"
    ).dropDuplicates(["key"])
    shingle_sets = materialize(
        candidate_texts.mapInArrow(
            partial(_compute_shingle_sets, words_per_shingle),
            "group long, id long, payload binary",
        )
    )
    is_similar = partial(
        minhash.similar_sets, Fraction(threshold).limit_denominator(10**6)
    )
    components = connected_components(
        build_spanning_edges(shingle_sets, is_similar, block_size)
    )

    roots = representatives.join(components, "id", "left").select(
        "digest", F.nvl("root", "id").alias("root")
    )
    doc_id = F.col("key.doc_id")
    component_id = F.when(doc_id.isNotNull(), F.nvl("root", doc_id))
    return signatures.join(roots, "digest", "left").select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Keep the document with the smallest id in each group, deduplicating rows with the same id and text."""
    groups = near_duplicate_groups(documents, threshold).dropna(subset="doc_id")
    id_stats = groups.groupBy(F.col("doc_id").alias("id")).agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicate_ids = materialize(id_stats.filter(~F.col("kept") | (F.col("rows") > 1)))
    flagged = select_keyed_rows(documents).join(
        broadcast_if_small(duplicate_ids, 32),
        F.col("key.doc_id") == F.col("id"),
        "left",
    )
    deduplicated = flagged.filter(F.col("kept").isNull())
    if not duplicate_ids.filter("kept").isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter("kept").dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def build_lsh_index(signatures: DataFrame, radius: int) -> DataFrame:
    """Return ``group, id, payload`` for each signature position, keyed by a hash of the rest of that position's chunk."""
    length = minhash.SIGNATURE_LENGTH
    n_chunks = radius // 2 + 1
    chunk_offsets = [chunk * length // n_chunks for chunk in range(n_chunks + 1)]
    bounds = [
        (start, end)
        for start, end in zip(chunk_offsets, chunk_offsets[1:], strict=False)
        for _ in range(start, end)
    ]
    position = F.col("place")
    start, end = (F.lit(list(values))[position] for values in zip(*bounds, strict=True))
    prefix = F.substring("payload", start + 1, position - start)
    suffix = F.substring("payload", position + 2, end - position - 1)
    exploded = signatures.select(
        "id",
        "payload",
        F.explode(F.sequence(F.lit(0), F.lit(length - 1))).alias("place"),
    )
    return exploded.select(
        F.xxhash64(position, prefix, suffix).alias("group"), "id", "payload"
    )


def _compute_signatures(
    words_per_shingle: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        sets = minhash.shingle_sets(batch["text"], words_per_shingle)
        offsets = np.arange(len(sets) + 1) * minhash.SIGNATURE_LENGTH
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_shingles": [len(shingles) for shingles in sets],
                "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "payload": arrays.binary_array(
                    minhash.signatures(sets).ravel(), offsets
                ),
            }
        )


def _compute_shingle_sets(
    words_per_shingle: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        payloads = [
            shingles.tobytes()
            for shingles in minhash.shingle_sets(batch["text"], words_per_shingle)
        ]
        yield batch.select(["group", "id"]).append_column(
            "payload", pa.array(payloads, pa.binary())
        )
