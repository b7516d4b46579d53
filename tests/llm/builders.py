"""Helpers for building small text DataFrames. All test data is synthetic."""

import random

from tickloom.schemas import LONG, STRING, build_schema
from tickloom.session import create_small_dataframe

# Column names that the operators also use internally, included to catch name collisions.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "id",
    "score",
    "kept",
    "hash",
    "words",
    "names",
    "payload",
    "block",
    "salt",
    "digest",
)


def documents(spark, texts, ids=None):
    """Build a multi-partition DataFrame with ``doc_id``, ``text`` and the conflicting columns."""
    schema = build_schema(
        doc_id=LONG, text=STRING, **dict.fromkeys(CONFLICTING_COLUMN_NAMES, STRING)
    )
    rows = [
        (doc_id, text, *CONFLICTING_COLUMN_NAMES)
        for doc_id, text in zip(ids or range(len(texts)), texts, strict=True)
    ]
    return create_small_dataframe(spark, rows, schema).repartition(3)


def pages(spark, rows):
    schema = build_schema(
        page_id=LONG,
        url=STRING,
        html=STRING,
        **dict.fromkeys(CONFLICTING_COLUMN_NAMES, STRING)
    )
    return create_small_dataframe(
        spark, [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows], schema
    ).repartition(3)


def random_text(seed, words=60):
    """Generate deterministic text from pseudo-words. Texts with different seeds rarely share a word trigram."""
    rng = random.Random(seed)
    syllables = "ba de fi go ku la me ni po ru sa te vi wo zu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    )
