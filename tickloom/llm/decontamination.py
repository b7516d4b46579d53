"""Finding benchmark items in documents, also when their numbers, names and units were changed. SQL functions only.

Both sides are reduced to *templates*, in which such tokens are typed placeholders. Windows of the templates
are joined by their hash. The windows of one item that match at the same shift are an alignment, and an
alignment counts if it fills the slots consistently: what is one value in the item is one value in the
document, and different people stay different.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.steps import (
    broadcast_if_small,
    select_keyed_rows,
    select_keyed_texts,
    let,
    materialize,
)

# A run of letters, a number, a unit sign, or one character of a script that is written without spaces.
_TOKEN_PATTERN = r"[a-z[\p{L}\p{M}&&[^぀-鿿]]]++|\d++(?:[.,]\d++){0,6}|[%$€£¥°぀-鿿]"

# English words by the placeholder they become, and words that are no names although they open sentences.
_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million""".split()
_UNITS = """% $ € £ ¥ ° percent dollar dollars euro euros cent cents mm cm km meter meters metre metres kilometer
kilometers kilometre kilometres inch inches foot feet yard yards mile miles mg kg gram grams kilogram kilograms ounce
ounces pound pounds ton tons ml liter liters litre litres gallon gallons cup cups seconds minute minutes hour hours day
days week weeks month months year years mph kph degree degrees""".split()
_PRONOUNS = "he she him her his hers himself herself".split()
_STOP_WORDS = """a after all an and are as at before but by can do does each every for from how if in is it of on or
so that the then there these they this to was we what when where which while who why with you""".split()

_NUMBER = "<number>"
_UNIT = "<unit>"
_NAME = "<name>"
_PRONOUN = "<pronoun>"
_MIN_ITEM_TOKENS = 5
_MIN_LITERALS = 3
_BLOOM_FILTER_WORDS = 1 << 20
_MAX_CONFLICT_RATIO = 0.1
_MIN_VERBATIM_RATIO = 0.75


def detect_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_coverage: float = 0.5,
    long_match: int = 50,
) -> DataFrame:
    """One row per input row: ``doc_id, contaminated, item_ids``, and ``coverage, reparameterised`` of its best match.

    A document is contaminated by an item (``item_id, text``) if consistent alignments cover ``min_coverage`` of the
    item's tokens, or ``long_match`` tokens. Punctuation and spacing do not matter, nor does a passage being
    in upper or lower case. An item shorter than the window must match as a whole, and one of fewer than five
    tokens is too common to count. Null and empty texts match nothing. Ids may be null or repeated.
    """
    best = F.max(F.struct("coverage", (~F.col("reparameterised")).alias("is_verbatim")))
    found = _match_benchmark_items(
        documents, benchmark, window, min_coverage, long_match
    ).groupBy("key")
    verdicts = materialize(
        found.agg(
            F.sort_array(F.collect_set("item.id")).alias("item_ids"), best.alias("best")
        )
    )
    judged = select_keyed_texts(documents).join(
        broadcast_if_small(verdicts, 8 * F.size("item_ids") + 96), "key", "left"
    )
    return judged.select(
        "key.doc_id",
        F.col("best").isNotNull().alias("contaminated"),
        F.nvl("item_ids", F.array()).alias("item_ids"),
        F.nvl("best.coverage", F.lit(0.0)).alias("coverage"),
        F.nvl(~F.col("best.is_verbatim"), F.lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_coverage: float = 0.5,
    long_match: int = 50,
) -> DataFrame:
    """The rows, with all their columns, that ``find_leaks`` finds clean."""
    leaked = materialize(
        _match_benchmark_items(documents, benchmark, window, min_coverage, long_match)
        .select("key")
        .distinct()
    )
    return (
        select_keyed_rows(documents)
        .join(broadcast_if_small(leaked), "key", "left_anti")
        .select("row.*")
    )


def _match_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int,
    min_coverage: float,
    long_match: int,
) -> DataFrame:
    index = materialize(_build_benchmark_windows(benchmark, window))
    widths = [row.width for row in index.select("width").distinct().collect()]
    texts = _tokenize_with_templates(select_keyed_texts(documents)).withColumn(
        "width", F.explode(F.lit(widths or [window]))
    )
    words = F.slice("words", F.col("start") + 1, "width")
    windows = _apply_bloom_filter(_windows(texts, window), index).select(
        "key", "hash", "start", words.alias("found")
    )

    # A window of hardly anything but slots fits any table of figures, unless the values agree too.
    matches = windows.join(broadcast_if_small(index, 32 * window + 96), "hash")
    matches = matches.filter(F.col("is_specific") | (F.col("found") == F.col("wanted")))
    tokens = F.transform(
        F.arrays_zip("kind", "wanted", "found"),
        lambda token, at: token.withField("place", F.col("item_start") + at),
    )
    shift = (F.col("start") - F.col("item_start")).alias("shift")
    aligned = F.array_distinct(F.flatten(F.collect_set(tokens)))
    alignments = matches.groupBy("key", "item", shift).agg(aligned.alias("tokens"))

    slots = F.filter("tokens", lambda token: token["kind"].isin(_NUMBER, _UNIT, _NAME))
    covered = F.size(F.array_distinct(F.flatten(F.collect_set("tokens.place"))))
    is_changed = F.exists("tokens", lambda token: token["wanted"] != token["found"])
    return (
        alignments.filter(let(slots, _is_consistent_substitution))
        .groupBy("key", "item")
        .agg(covered.alias("covered"), F.max(is_changed).alias("reparameterised"))
        .withColumn("coverage", F.col("covered") / F.col("item.tokens"))
        .filter((F.col("coverage") >= min_coverage) | (F.col("covered") >= long_match))
    )


def _apply_bloom_filter(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Drop the windows that a Bloom filter of the index rules out, so that few are shuffled if the index is large.

    The filter is a table of at most ``_FILTER_WORDS`` 64-bit words, of which a window sets three bits in one.
    """
    word = F.shiftright("hash", 18).bitwiseAND(_BLOOM_FILTER_WORDS - 1)
    bits = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {skip}) & 63))" for skip in (0, 6, 12)
        )
    )
    bloom = index.groupBy(word.alias("word")).agg(F.bit_or(bits).alias("set_bits"))
    probed = windows.withColumn("word", word).join(F.broadcast(bloom), "word")
    return probed.filter(F.col("set_bits").bitwiseAND(bits) == bits)


def _is_consistent_substitution(slots: Column) -> Column:
    def distinct(among: Column, *sides: str) -> Column:
        return F.size(
            F.array_distinct(
                F.transform(
                    among, lambda slot: F.concat_ws(" ", *(slot[s] for s in sides))
                )
            )
        )

    names = F.filter(slots, lambda slot: slot["kind"] == _NAME)
    split_values = distinct(slots, "wanted", "found") - distinct(slots, "wanted")
    merged_names = distinct(names, "wanted", "found") - distinct(names, "found")
    unchanged = F.size(F.filter(slots, lambda slot: slot["wanted"] == slot["found"]))
    is_nearly_verbatim = unchanged >= _MIN_VERBATIM_RATIO * F.size(slots)
    return is_nearly_verbatim | (
        split_values + merged_names <= _MAX_CONFLICT_RATIO * F.size(slots)
    )


def _tokenize_with_templates(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by its lower-case ``words`` and, token for token, its ``template``."""

    def canonical(token: Column, word: Column) -> Column:
        is_name = (token != word) & (token != F.upper(token)) & ~word.isin(_STOP_WORDS)
        listed = (
            F.when(word.isin(_UNITS), _UNIT)
            .when(word.isin(_PRONOUNS), _PRONOUN)
            .otherwise(_NUMBER)
        )
        return (
            F.when(word.isin(_UNITS + _PRONOUNS + _NUMBER_WORDS), listed)
            .when(word < ":", _NUMBER)
            .when(is_name, _NAME)
            .otherwise(word)
        )

    return (
        texts.withColumn(
            "tokens", F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0)
        )
        .withColumn("words", F.transform("tokens", lambda token: F.lower(token)))
        .withColumn("template", F.zip_with("tokens", "words", canonical))
        .drop("text", "tokens")
    )


def _windows(templates: DataFrame, max_width: int) -> DataFrame:
    """A row with ``start`` and ``hash`` for each window of the row's ``width``."""
    template = F.col("template")
    start = F.col("start")
    width = F.col("width")
    starts = F.when(
        F.size(template) >= width, F.sequence(F.lit(0), F.size(template) - width)
    )
    window_hash = F.xxhash64(
        *(F.when(width > skip, template[start + skip]) for skip in range(max_width))
    )
    return templates.withColumn("start", F.explode(starts)).withColumn(
        "hash", window_hash
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """The windows of each item, as written and in lower case, since names cannot be told in a text without case."""
    spellings = benchmark.select(
        "item_id", F.explode(F.array("text", F.lower("text"))).alias("text")
    )
    templates = _tokenize_with_templates(
        spellings.distinct().withColumn("spelling", F.xxhash64("text"))
    )
    width = F.least(F.greatest(F.size("words"), F.lit(_MIN_ITEM_TOKENS)), F.lit(window))
    kinds, words = (
        F.slice(name, F.col("start") + 1, "width") for name in ("template", "words")
    )
    return _windows(templates.withColumn("width", width), window).select(
        "hash",
        "width",
        F.struct(
            F.col("item_id").alias("id"), "spelling", F.size("words").alias("tokens")
        ).alias("item"),
        F.col("start").alias("item_start"),
        kinds.alias("kind"),
        words.alias("wanted"),
        (
            F.size(F.filter(kinds, lambda kind: ~kind.startswith("<"))) >= _MIN_LITERALS
        ).alias("is_specific"),
    )
