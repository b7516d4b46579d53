"""A homomorphic hash of a text's multiset of paragraphs (Bellare and Micciancio, 1997), in SQL functions only.

Each paragraph is hashed to a wide vector, and a fingerprint is the sum of those vectors, lane by lane,
modulo powers of two. Order does not matter, repeats do, and a paragraph is inserted or deleted by adding
or subtracting its vector, without the rest of the text.

The vector has two parts. 16 lanes of 32 bits are the paragraph's SHA-512 and decide equality; they guard
against accident, not against an attacker who crafts thousands of paragraphs. In 256 lanes of 16 bits
each shingle of four words in the paragraph adds +1 or -1. Their sum is a count sketch, which tells how
much two texts share, even if no paragraph was left untouched.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.steps import let

# Each part as (hex digits before it, lanes, hex digits per lane).
_DIGEST_LAYOUT = (0, 16, 8)
_SKETCH_LAYOUT = (128, 256, 4)
_LaneLayout = tuple[int, int, int]

_SHINGLE_WORDS = 4
_WHITE_SPACE = " \t\x0b\x0c\r"


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` for every row, whatever its id, without a shuffle."""
    return documents.select("doc_id", fingerprint(F.col("text")).alias("fingerprint"))


def fingerprint(text: Column) -> Column:
    """A text's fingerprint as 1,152 lower-case hex digits.

    Paragraphs are the lines, trimmed, that are not blank. A null text, or one without any, gives all zeros.
    """
    lines = F.transform(
        F.split(F.nvl(text, F.lit("")), "\n"),
        lambda line: F.btrim(line, F.lit(_WHITE_SPACE)),
    )
    paragraphs = F.array_remove(lines, "")
    return let(
        paragraphs,
        lambda found: F.lower(F.concat(_digest_sum(found), _sketch_sum(found))),
    )


def insert_paragraphs(existing: Column, text: Column) -> Column:
    """The fingerprint after the paragraphs of ``text`` are added."""
    return _combine_fingerprints(
        existing, fingerprint(text), lambda old, new: old + new
    )


def delete_paragraphs(existing: Column, text: Column) -> Column:
    """The fingerprint after one copy of each paragraph of ``text`` is taken out. Inserting them again undoes it."""
    return _combine_fingerprints(
        existing, fingerprint(text), lambda old, gone: old - gone
    )


def likeness(left: Column, right: Column) -> Column:
    """An estimate, from 0 to 1, of the Jaccard similarity of two texts' shingles, from their fingerprints alone.

    It is 1 only for equal fingerprints, and null if either is null. Unrelated texts get up to about 0.1.
    """

    def total(values: Column) -> Column:
        return F.aggregate(
            values, F.lit(0).cast("long"), lambda so_far, value: so_far + value
        )

    def estimate(pair: Column) -> Column:
        shared = F.greatest(
            total(F.zip_with(pair[0], pair[1], lambda a, b: a * b)), F.lit(0)
        )
        different = F.greatest(
            total(F.zip_with(pair[0], pair[1], lambda a, b: (a - b) * (a - b))),
            F.lit(1),
        )
        return let(shared, lambda common: common / (common + different))

    def counts(value: Column) -> Column:
        half = 16 ** _SKETCH_LAYOUT[2] // 2
        return let(
            value,
            lambda digits: F.transform(
                _read(digits, _SKETCH_LAYOUT), lambda n: n.bitwiseXOR(half) - half
            ),
        )

    return F.when(left == right, 1.0).when(
        left != right, let(F.array(counts(left), counts(right)), estimate)
    )


def _digest_sum(paragraphs: Column) -> Column:
    digests = F.transform(paragraphs, lambda paragraph: F.sha2(paragraph, 512))
    zeros = F.array_repeat(F.lit(0).cast("long"), _DIGEST_LAYOUT[1])
    sums = F.aggregate(
        digests,
        zeros,
        lambda lanes, new: F.zip_with(
            lanes, _read(new, _DIGEST_LAYOUT), lambda a, b: a + b
        ),
    )
    return _write(sums, _DIGEST_LAYOUT)


def _sketch_sum(paragraphs: Column) -> Column:
    """Each shingle, or a paragraph too short to have one, draws an even slot: lane n counts 4n up and 4n + 2 down.

    The odd numbers are sorted in among the draws as dividers, so one sort counts all slots: a slot was
    drawn as often as there are places between its two dividers.
    """
    slots = 4 * _SKETCH_LAYOUT[1]

    def draws(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - (_SHINGLE_WORDS - 1), F.lit(1))
        )
        return F.transform(
            starts,
            lambda start: F.hash(F.slice(words, start, _SHINGLE_WORDS)).bitwiseAND(
                slots - 2
            ),
        )

    def counts(places: Column) -> Column:
        return F.transform(
            _lane_indices(_SKETCH_LAYOUT),
            lambda n: 2 * places[2 * n + 1] - places[2 * n] - places[2 * n + 2],
        )

    drawn = F.flatten(
        F.transform(paragraphs, lambda paragraph: let(F.split(paragraph, " "), draws))
    )
    in_order = F.sort_array(
        F.concat(F.sequence(F.lit(-1), F.lit(slots), F.lit(2)), drawn)
    )
    divider_places = F.transform(
        in_order, lambda slot, at: F.when(slot.bitwiseAND(1) == 1, at).otherwise(-1)
    )
    return _write(let(F.array_remove(divider_places, -1), counts), _SKETCH_LAYOUT)


def _combine_fingerprints(
    left: Column, right: Column, operation: Callable[[Column, Column], Column]
) -> Column:
    def combined(pair: Column, part: _LaneLayout) -> Column:
        return _write(
            F.zip_with(_read(pair[0], part), _read(pair[1], part), operation), part
        )

    both = F.array(F.nvl(left, fingerprint(F.lit(""))), right)
    return let(
        both,
        lambda pair: F.lower(
            F.concat(combined(pair, _DIGEST_LAYOUT), combined(pair, _SKETCH_LAYOUT))
        ),
    )


def _lane_indices(part: _LaneLayout) -> Column:
    return F.sequence(F.lit(0), F.lit(part[1] - 1))


def _read(digits: Column, part: _LaneLayout) -> Column:
    skipped, _, width = part

    def lane(raw: Column, number: Column) -> Column:
        return F.conv(
            F.substring(raw, number * width + (skipped + 1), width).cast("string"),
            16,
            10,
        ).cast("long")

    # A substring of bytes is found at once; one of characters is counted from the start.
    return let(
        digits.cast("binary"),
        lambda raw: F.transform(_lane_indices(part), lambda number: lane(raw, number)),
    )


def _write(values: Column, part: _LaneLayout) -> Column:
    width = part[2]
    return F.array_join(
        F.transform(
            values, lambda n: F.lpad(F.hex(n.bitwiseAND(16**width - 1)), width, "0")
        ),
        "",
    )
