import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import collect_sorted_rows
from tests.llm.builders import documents, random_text
from tickloom.llm import arrays, queries
from tickloom.llm.repeats import find_repeats
from tickloom.llm.suffix_array import maximal_repeats


def reference_repeat_removal(rows, min_length):
    """Yield (doc_id, original byte count, retained bytes, removed spans) for each (doc_id, text) row."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_ngram = {}
    for doc_id, data in sorted(row for row in encoded_rows if row[0] is not None):
        for start in range(len(data) - min_length + 1):
            first_doc_by_ngram.setdefault(data[start : start + min_length], doc_id)
    for doc_id, data in encoded_rows:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (
                doc_id is not None
                and first_doc_by_ngram[data[start : start + min_length]] < doc_id
            ):
                removal_mask[start : start + min_length] = b"x" * min_length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", removal_mask)
        ]
        yield doc_id, len(data), bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        ), spans


@pytest.mark.parametrize("seed", range(25))
def test_maximal_repeats_match_brute_force(seed):
    rng = random.Random(seed)
    strings = list(
        {
            bytes(rng.choices(b"ab\0", [5, 3, 1], k=rng.randint(3, 12))): None
            for _ in range(6)
        }
    )
    copy_counts = np.array([rng.choice([1, 1, 2]) for _ in strings])
    matches_by_substring = defaultdict(list)
    for string_index, string in enumerate(strings):
        for start in range(len(string)):
            for end in range(start + 3, len(string) + 1):
                for _ in range(copy_counts[string_index]):
                    contexts = (
                        string[start - 1 : start] or object(),
                        string[end : end + 1] or object(),
                    )
                    matches_by_substring[string[start:end]].append(
                        (string_index, start, *contexts)
                    )
    expected = [
        (len(substring), sorted({match[:2] for match in matches}))
        for substring, matches in matches_by_substring.items()
        if len({match[2] for match in matches})
        > 1
        < len({match[3] for match in matches})
    ]
    result = maximal_repeats(
        *arrays.flatten_strings(pa.array(strings)),
        np.zeros(len(strings)),
        copy_counts,
        3,
    )
    occurrences = np.split(
        np.column_stack([result.string, result.start]), result.offsets[1:-1]
    )
    assert sorted(
        (n, sorted(map(tuple, positions)))
        for n, positions in zip(result.length, occurrences)
    ) == sorted(expected)


@pytest.mark.parametrize(("length", "hot_count"), [(50, 1000), (50, 3), (24, 1000)])
def test_removal_matches_reference_on_edge_cases(spark, length, hot_count):
    rng = random.Random(2)
    passage = random_text(1, 40)
    long_text = random_text(9, 240_000)
    texts = [
        passage,
        f"{random_text(2)}{passage[:50]}#",
        f"#{passage[:49]}#",
        passage[:30],
        passage[30:60],
        None,
        "",
    ]
    texts += [
        f"{random_text(3)} {random_text(3)}",
        "é" * 40,
        "è" + "é" * 60,
        "\0" * 70,
        "\0" * 90,
        long_text,
        long_text[65_500:65_600],
    ]
    texts += ["".join(rng.choices(["abababab", "ab", "a"], k=40)) for _ in range(12)]
    rows = [
        *enumerate(texts),
        (None, passage),
        (None, random_text(5)),
        (90, random_text(5)),
        (90, random_text(5)),
        (-4, long_text[-80:]),
    ]
    ids, texts = zip(*rows, strict=True)
    deduplicated_df = find_repeats(
        documents(spark, texts, ids), length, hot_count
    ).remove_later_copies()
    actual = [tuple(row.values()) for row in deduplicated_df.toArrow().to_pylist()]
    assert sorted(actual, key=str) == sorted(
        reference_repeat_removal(rows, length), key=str
    )


def test_group_covers_full_passage_and_all_occurrences(spark):
    passage = random_text(1, 200)[:700]
    texts = [f"{random_text(n + 2)}{n}{passage}{n}" for n in range(5)] + [
        f"{passage}|{passage}"
    ]
    groups = collect_sorted_rows(
        find_repeats(documents(spark, texts)).groups(),
        "doc_id",
        "start",
        "length",
        "occurrences",
        "first_doc_id",
    )
    assert groups == [
        (n, match.start(), 700, 7, 0)
        for n, text in enumerate(texts)
        for match in re.finditer(passage, text)
    ]


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_input_and_null_text(spark, texts):
    assert find_repeats(documents(spark, texts)).remove_later_copies().count() == len(
        texts
    )


def test_sample_documents_match_reference(spark, data_root):
    sf_dir = f"{data_root}/sf0.001"
    rows = collect_sorted_rows(
        queries.read_table(spark, sf_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(queries.removed_repeats(spark, sf_dir)) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, retained_bytes, spans in reference_repeat_removal(rows, 50)
    ]
