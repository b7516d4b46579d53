"""Replacing personal data by realistic stand-ins, in SQL functions only.

An entity's surrogate is drawn from a keyed hash of its value, so all its mentions in the corpus get the same one,
each in its own format. A draw is rejected if it is a real value in the corpus or another entity's surrogate,
so different entities stay different. Given names are too few for that and are permuted within their
script and gender instead.
"""

import hashlib
import hmac
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm import entities
from tickloom.llm.entities import IDENTIFIER_TYPES, interleave
from tickloom.llm.steps import (
    broadcast_if_small,
    select_keyed_rows,
    select_keyed_texts,
    let,
    materialize,
)

_GENERATED_ENTITY_TYPES = {**IDENTIFIER_TYPES, "surname": entities.SURNAME_TYPE}
_ENTITY_KEY_COLUMNS = ["kind", "value"]
_MAX_ATTEMPTS = 64


def pseudonymize_pii(
    documents: DataFrame, secret: str, count_as: str | None = None
) -> DataFrame:
    """Every row with all its columns, and surrogates in its ``text``. ``count_as`` names a column for their number.

    It finds e-mail and IP addresses, phone, card, bank account and social security numbers, passwords, access
    keys and people. A person is a title or a common given name followed by capitalised words; those words are then
    replaced wherever the document uses them, alone too. A null text, or one without any entity, stays as it is.
    Ids may be null or repeated. Query plans hold a hash of ``secret`` that is as sensitive as the secret itself.
    """
    key = hashlib.sha256(secret.encode()).hexdigest()
    mentions = materialize(find_mentions(documents))
    surrogates = assign_surrogates(mentions.select(_ENTITY_KEY_COLUMNS).distinct(), key)
    rendered = _case_when_kind(
        {
            name: kind.render(F.col("surrogate"), F.col("body"))
            for name, kind in IDENTIFIER_TYPES.items()
        }
    )
    replacement = F.concat("label", rendered.otherwise(F.col("surrogate"))).alias(
        "replacement"
    )
    is_name = ~F.col("kind").isin(*IDENTIFIER_TYPES) & F.col("value").rlike(
        rf"\A{entities.NAME_WORD_PATTERN}\z"
    )
    edits = materialize(
        mentions.join(
            broadcast_if_small(surrogates, 2 * F.octet_length("value") + 64),
            _ENTITY_KEY_COLUMNS,
        )
        .groupBy("key")
        .agg(
            F.collect_set(F.when(is_name, F.col("value"))).alias("names"),
            F.sort_array(F.collect_set(F.struct("place", replacement)))[
                "replacement"
            ].alias("replacements"),
        )
    )
    edit_bytes = 2 * F.octet_length(F.array_join("replacements", " " * 8)) + 64
    joined = select_keyed_rows(documents).join(
        broadcast_if_small(edits, edit_bytes), "key", "left"
    )
    text = F.col("row.text")
    replacements = F.col("replacements")
    rewritten = interleave(
        F.split(text, _mention_pattern(F.col("names"))), replacements
    )
    row = F.col("row").withField(
        "text", F.when(replacements.isNull(), text).otherwise(rewritten)
    )
    if count_as:
        row = row.withField(
            count_as, F.nvl(F.array_size(replacements), F.lit(0)).cast("long")
        )
    return joined.select(F.inline(F.array(row)))


def find_mentions(documents: DataFrame) -> DataFrame:
    """A row per mention: the document's ``key``, and the mention's ``place, kind, label, body`` and ``value``."""
    people = F.array_join(
        F.regexp_extract_all("text", F.lit(entities.PERSON_PATTERN), 0), " "
    )
    names = F.array_except(
        F.regexp_extract_all(people, F.lit(entities.NAME_WORD_PATTERN), 0),
        F.lit(entities.TITLES),
    )
    found = F.regexp_extract_all("text", _mention_pattern(names), 0)
    mentions = select_keyed_texts(documents).select(
        "key", F.posexplode(found).alias("place", "mention")
    )

    mention = F.col("mention")
    whole = {
        name: rf"\A({kind.label})(?:{kind.body})\z"
        for name, kind in IDENTIFIER_TYPES.items()
    }
    kinds = [F.when(mention.rlike(pattern), name) for name, pattern in whole.items()]
    kind_of = F.coalesce(
        *kinds,
        F.when(mention.isin(entities.ALL_GIVEN_NAMES), "given_name"),
        F.lit("surname"),
    )
    label = _case_when_kind(
        {name: F.regexp_extract(mention, pattern, 1) for name, pattern in whole.items()}
    ).otherwise("")
    value = _case_when_kind(
        {name: kind.value(F.col("body")) for name, kind in IDENTIFIER_TYPES.items()}
    ).otherwise(F.col("body"))
    return (
        mentions.withColumn("kind", kind_of)
        .withColumn("label", label)
        .withColumn("body", F.substr(mention, F.length("label") + 1))
        .withColumn("value", value)
        .drop("mention")
    )


def assign_surrogates(found: DataFrame, key: str) -> DataFrame:
    """``kind, value, surrogate`` for distinct entities. Those whose draw collides draw again, until none is left."""
    found = materialize(found)
    given_names = _permuted_given_names(key)
    permuted = F.map_from_arrays(
        F.lit(list(given_names)), F.lit(list(given_names.values()))
    )[F.col("value")]
    assigned = found.filter(F.col("kind") == "given_name").withColumn(
        "surrogate", permuted
    )
    pending = found.filter(F.col("kind") != "given_name")
    for attempt in range(_MAX_ATTEMPTS):
        draws = materialize(
            pending.withColumn("surrogate", _generate_surrogate(key, attempt))
        )
        taken = found.select(F.col("value").alias("surrogate")).union(
            assigned.select("surrogate")
        )
        free = draws.join(taken, "surrogate", "left_anti")
        claims = free.groupBy("surrogate").agg(
            F.min(F.struct(_ENTITY_KEY_COLUMNS)).alias("first")
        )
        granted = materialize(claims.select("first.*", "surrogate"))
        assigned = assigned.union(granted)
        pending = draws.join(granted, _ENTITY_KEY_COLUMNS, "left_anti").select(
            _ENTITY_KEY_COLUMNS
        )
        if granted.count() == draws.count():
            return assigned
    raise RuntimeError(
        f"the format of {pending.first().kind} has too few values to keep all its entities distinct"
    )


def _generate_surrogate(key: str, attempt: int) -> Column:
    def invent(seed: Column) -> Column:
        return _case_when_kind(
            {
                name: kind.invent(F.col("value"), seed, attempt)
                for name, kind in _GENERATED_ENTITY_TYPES.items()
            }
        )

    return let(
        F.sha2(
            F.concat_ws(
                "\x1f", F.lit(key), *_ENTITY_KEY_COLUMNS, F.lit(f"{attempt}{key}")
            ),
            256,
        ),
        invent,
    )


def _permuted_given_names(key: str) -> dict[str, str]:
    """Each list is put in a keyed order and every name moves on by one, so that none stays and no two meet."""
    moves = {}
    for names in entities.GIVEN_NAMES.values():
        cycle = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        moves.update(zip(cycle, cycle[1:] + cycle[:1], strict=True))
    return moves


def _mention_pattern(names: Column) -> Column:
    """One pattern for all identifiers and for the name words of a document. ``(?!)`` matches nothing."""
    identifiers = "|".join(
        f"(?:{kind.label})(?:{kind.body})" for kind in IDENTIFIER_TYPES.values()
    )
    any_name = F.concat_ws("|", F.lit("(?!)"), names)
    return F.concat(
        F.lit(f"{entities.WORD_START}(?:{identifiers}|(?:"),
        any_name,
        F.lit(f"){entities.WORD_END})"),
    )


def _case_when_kind(results: dict[str, Column]) -> Column:
    return reduce(
        lambda cases, case: cases.when(F.col("kind") == case[0], case[1]),
        results.items(),
        F,
    )
