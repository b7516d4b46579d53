"""PII entity types, with their detection patterns and surrogate value generators."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.llm.steps import let

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Anna Barbara Camille Carmen Charlotte Claudia Elizabeth Emily Emma Fatima Hannah
        Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lucía Margaret Maria Marie Mary Olivia Patricia Priya Sarah
        Sophie Susan Ursula""".split(),
    (
        "Latin",
        "male",
    ): """Ahmed Andrew Antonio Carlos Charles Christopher Daniel David François George Hans Henry James
        Javier John José Joseph Juan Klaus Luis Matthew Michael Mohammed Paul Peter Pierre Rahul Richard Robert
        Stefan Thomas William""".split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    (
        "Greek",
        "female",
    ): "Αγγελική Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Βασίλειος Γεώργιος Γιάννης Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Χρήστος".split(),
}
ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Sr Sra".split()
# Suffixes that indicate gender in Slavic and Greek surnames.
_GENDERED_SUFFIX_PATTERN = (
    "(?<=..)(?:[оеё]ва?|ина?|ск(?:ий|ая)|[oe]va?|ová|sk[iay]|[οηαόήά]ς|ο[υύ])$"
)

# Maps each character class to the alphabet its replacements are sampled from.
_ALPHABETS = {
    "0123456789": "0123456789",
    "aeiouáàâäãåéèêëíìîïóòôöõøúùûü": "aeiou",
    "аеёиоуыэюяіїє": "аеиоу",
    "бвгджзйклмнпрстфхцчшщъь": "бвгдзклмнпрстфхш",
    "αεηιουωάέήίόύώϊϋ": "αεηιου",
    "βγδζθκλμνξπρσςτφχψ": "βγδζθκλμνπρστφχ",
}
_CONSONANTS = "bcdfghjklmnpqrstvwxyz"
# Fallback for other letters: an inclusive range of basic replacement letters for each Unicode script.
_SCRIPT_RANGES = {
    "Arabic": ("ت", "غ"),
    "Armenian": ("ա", "ֆ"),
    "Bengali": ("ক", "ন"),
    "Cyrillic": ("а", "ш"),
    "Devanagari": ("क", "न"),
    "Georgian": ("ა", "ჰ"),
    "Greek": ("α", "ρ"),
    "Han": ("人", "件"),
    "Hangul": ("가", "갛"),
    "Hebrew": ("א", "ת"),
    "Hiragana": ("か", "ち"),
    "Katakana": ("カ", "チ"),
    "Thai": ("ก", "ฮ"),
}
# After this many collisions, a short value gets a longer surrogate to enlarge the space of possible values.
_ATTEMPTS_PER_LENGTH = 3

WORD_START = r"(?<![\p{L}\p{N}])"
WORD_END = r"(?![\p{L}\p{N}])"
NAME_WORD_PATTERN = r"(?:O'|Ma?c)?\p{Lu}\p{Ll}{1,30}"
# Matches a title or known given name, followed by up to three capitalized words that do not repeat the given name.
PERSON_PATTERN = (
    rf"(?=\p{{Lu}}\p{{Ll}}{{1,12}}+\.? \p{{Lu}}){WORD_START}(?:(?:{'|'.join(TITLES)})\.?|({'|'.join(ALL_GIVEN_NAMES)}))"
    rf"(?:[ -](?!\1{WORD_END}){NAME_WORD_PATTERN}{WORD_END}){{1,3}}"
)


@dataclass(frozen=True)
class EntityType:
    """A PII type whose mentions match an optional ``label`` prefix, which is preserved, followed by a ``body``.

    ``value`` normalizes a body to the entity's canonical value, ``invent`` generates a surrogate from (value, seed,
    attempt), and ``render`` formats a value to match the original body.
    """

    body: str
    invent: Callable[[Column, Column, int], Column]
    label: str = ""
    value: Callable[[Column], Column] = lambda body: body
    render: Callable[[Column, Column], Column] = lambda value, body: value


def interleave(segments: Column, replacements: Column) -> Column:
    return F.array_join(
        F.zip_with(
            segments,
            replacements,
            lambda segment, replacement: F.concat_ws("", segment, replacement),
        ),
        "",
    )


def _seeded_random_index(
    seed: Column, position: Column, n_choices: Column | int
) -> Column:
    return F.pmod(F.xxhash64(seed, position), F.lit(n_choices)).cast("int")


def _scramble(value: Column, seed: Column) -> Column:
    """Replace each letter and digit with one of the same class, script and case. Hex strings remain valid hex."""

    def replace_char(is_hex: Column, character: Column, position: Column) -> Column:
        lower = F.lower(character)
        alphabet = F.when(is_hex & (lower >= "a"), "abcdef")
        for char_class, choices in {**_ALPHABETS, _CONSONANTS: _CONSONANTS}.items():
            alphabet = alphabet.when(F.contains(F.lit(char_class), lower), choices)
        alphabet = alphabet.when(~character.rlike(r"\p{L}"), character)
        for script, (first, last) in _SCRIPT_RANGES.items():
            letters = "".join(map(chr, range(ord(first), ord(last) + 1)))
            alphabet = alphabet.when(character.rlike(rf"\p{{Is{script}}}"), letters)
        alphabet = alphabet.otherwise(_CONSONANTS)
        sampled = let(
            alphabet,
            lambda choices: F.substring(
                choices, _seeded_random_index(seed, position, F.length(choices)) + 1, 1
            ),
        )
        return let(
            sampled,
            lambda replacement: F.when(character == lower, replacement).otherwise(
                F.upper(replacement)
            ),
        )

    def replace_all(is_hex: Column) -> Column:
        return F.array_join(
            F.transform(
                F.split(value, ""),
                lambda character, i: replace_char(is_hex, character, i),
            ),
            "",
        )

    return let(value.rlike("^[0-9a-fA-F:]{10,}$"), replace_all)


def _generate_word(value: Column, seed: Column, attempt: int) -> Column:
    padding = F.repeat(
        F.lower(F.right(value, F.lit(2))), attempt // _ATTEMPTS_PER_LENGTH
    )
    return _scramble(F.concat(value, padding), seed)


def _generate_word_keeping_suffix(
    ending: str, value: Column, seed: Column, attempt: int
) -> Column:
    stem = F.regexp_replace(value, ending, "")
    return F.concat(
        _generate_word(stem, seed, attempt), F.regexp_extract(value, ending, 0)
    )


def _generate_digits(value: Column, seed: Column, attempt: int) -> Column:
    """Generate a digit string of the same length, with a leading zero only if the original has one."""
    first = F.when(value.startswith("0"), 0).otherwise(
        2 + _seeded_random_index(seed, F.lit(0), 7)
    )
    rest = F.transform(
        F.sequence(F.lit(2), F.length(value)),
        lambda position: _seeded_random_index(seed, position, 10),
    )
    return F.concat(first.cast("string"), F.array_join(rest.cast("array<string>"), ""))


def _generate_card_number(value: Column, seed: Column, attempt: int) -> Column:
    """Generate a card number with the same leading network digit and a valid Luhn check digit."""

    def append_check_digit(digits: Column) -> Column:
        reversed_digits = F.split(F.reverse(digits), "").cast("array<int>")
        terms = F.transform(reversed_digits, lambda digit, i: digit * (2 - i % 2))
        total = F.aggregate(
            terms,
            F.lit(0),
            lambda acc, term: acc + F.when(term > 9, term - 9).otherwise(term),
        )
        return F.concat(digits, F.pmod(-total, F.lit(10)).cast("string"))

    account = F.substr(_generate_digits(value, seed, attempt), F.lit(3))
    return let(F.concat(F.left(value, F.lit(1)), account), append_check_digit)


def _generate_iban(value: Column, seed: Column, attempt: int) -> Column:
    """Generate an IBAN with the same country code and valid check digits."""
    country = F.left(value, F.lit(2))

    def add_check_digits(account: Column) -> Column:
        characters = F.split(F.concat(account, country, F.lit("00")), "")
        numbers = F.transform(
            characters, lambda character: F.conv(character, 36, 10).cast("int")
        )
        remainder = F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
        )
        return F.format_string("%s%02d%s", country, 98 - remainder, account)

    return let(_scramble(F.substr(value, F.lit(5)), seed), add_check_digits)


def _generate_ip_address(value: Column, seed: Column, attempt: int) -> Column:
    """Generate an IPv4 address that preserves each octet's digit count, or uses any length after repeated collisions."""

    def generate_octet(original: Column, position: Column) -> Column:
        if attempt >= _ATTEMPTS_PER_LENGTH:
            return 1 + _seeded_random_index(seed, position, 254)
        return F.lit([1, 10, 100])[F.length(original) - 1] + _seeded_random_index(
            seed, position, F.lit([9, 90, 155])[F.length(original) - 1]
        )

    return F.array_join(
        F.transform(F.split(value, r"\."), generate_octet).cast("array<string>"), "."
    )


def _numeric_entity_type(
    body: str,
    generator: Callable[[Column, Column, int], Column],
    label: str = "",
    digit: str = "0-9",
) -> EntityType:
    """Build an entity type that is identified by its digits, ignoring separators."""
    return EntityType(
        rf"(?:{body})(?![{digit}])",
        generator,
        label,
        value=lambda original: F.regexp_replace(original, f"[^{digit}]", ""),
        render=lambda digits, original: interleave(
            F.split(original, f"[{digit}]"), F.split(digits, "")
        ),
    )


def _match_case(value: Column, body: Column) -> Column:
    return F.when(body == F.upper(body), F.upper(value)).otherwise(value)


_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX_GROUP_PATTERN = "[0-9a-fA-F]{1,4}+"
_SECRET_LABEL_PATTERN = (
    r"(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)[\"']?"
)

# If two types match at the same position, the one listed first takes precedence.
IDENTIFIER_TYPES = {
    "email": EntityType(
        r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}",
        partial(_generate_word_keeping_suffix, r"\.[^.]*$"),
        value=F.lower,
        render=_match_case,
    ),
    "secret": EntityType(
        r"(?=[^\s\"']{0,64}[A-Za-z\d])[^\s\"']{6,}+",
        _generate_word,
        label=rf"{_SECRET_LABEL_PATTERN} {{0,3}}(?:=|:(?= {{0,3}}(?:[\"']|[^\s\"']{{0,64}}\d))) {{0,3}}[\"']?",
    ),
    "access_key": EntityType(
        r"(?<=A)[A-Z\d]{16}|(?<!A)[A-Za-z\d]{20,}+",
        _generate_word,
        label="A[KS]IA|gh[pousr]_|sk-",
    ),
    "card": _numeric_entity_type(
        r"(?<!\d\.)(?:\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
        _generate_card_number,
    ),
    "ip_address": EntityType(
        rf"(?<!\d\.)(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}(?!\.?\d)",
        _generate_ip_address,
    ),
    "ipv6_address": EntityType(
        rf"(?=[0-9a-fA-F]{{4}}:)(?=[0-9a-fA-F:]{{10}})(?:(?:{_HEX_GROUP_PATTERN}:){{7}}|(?:{_HEX_GROUP_PATTERN}:){{1,6}}:(?:{_HEX_GROUP_PATTERN}:){{0,5}}){_HEX_GROUP_PATTERN}",
        lambda value, seed, attempt: _scramble(value, seed),
        value=F.lower,
        render=_match_case,
    ),
    "iban": _numeric_entity_type(
        r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
        _generate_iban,
        digit="0-9A-Z",
    ),
    "social_security": _numeric_entity_type(r"\d{3}-\d\d-\d{4}", _generate_digits),
    "phone": _numeric_entity_type(
        r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|(?<=\+\d{1,3}[ .-]?)\(?\d(?:\)?[ .-]?\d){6,10}",
        _generate_digits,
        label=r"(?:\+(?:[17]|\d{3}(?=[ .-])|\d\d)[ .-]?)?",
    ),
}
SURNAME_TYPE = EntityType(
    NAME_WORD_PATTERN, partial(_generate_word_keeping_suffix, _GENDERED_SUFFIX_PATTERN)
)
