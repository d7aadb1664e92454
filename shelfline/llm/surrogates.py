"""Column expressions for keyed pseudonymization that preserves an entity's type, format, script and gender."""

import hashlib
import hmac
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.functions.columns import let
from shelfline.llm import entities

_DIGITS = "0123456789"
_HEX = [_DIGITS, "abcdef"]
# Digits, then the vowels and consonants of the Latin, Cyrillic and Greek scripts.
_ALPHABETS = [
    _DIGITS,
    *("aeiou", "bcdfghjklmnpqrstvwxyz", "àáâäèéêëìíîïòóôöùúûü", "çñß"),
    *("аеёиоуыэюя", "бвгджзклмнпрстфхцчшщ"),
    *("αεηιουω", "άέήίόύώ", "βγδζθκλμνξπρστφχψ"),
]
# Name suffixes that indicate gender.
_GENDERED_ENDING = "(?<=..)(?:[oe]va?|ina|sk[aiy]|[aeo]|[ое]ва?|ина?|ск(?:ая|ий)|[ая]|[οόηήαά]ς|ο[υύ]|[αάηή])$"
# The parts of an identity that are excluded from scrambling, by entity kind.
_PRESERVED_PREFIXES = {
    **dict.fromkeys(["card", "ipv6", "ssn"], "^."),
    "iban": "^..",
    "mac": "^..",
    "phone": "^0?.",
    "secret": f"^{entities.KEY_PREFIXES}",
}
_PRESERVED_SUFFIXES = {"email": "@.*", "family_name": _GENDERED_ENDING}
# Generated digits that make a value invalid: a house number's leading 0, a phone exchange's leading 0 or 1,
# and the last digit of a social security number's area 000 or 666, group 00 or serial 0000.
_INVALID_DIGIT_PATTERNS = {
    "street": r"(?<!\d)0",
    "phone": r"(?<=^[2-9]\d\d)[01](?=\d{6}$)",
    "ssn": r"(?<=^00)0|(?<=^66)6|(?<=^...0)0|(?<=000)0$",
}
# The format is relaxed by one more level each time this many attempts have collided.
_STRICT_ATTEMPTS = 6
# Padding appended per relaxation level: a syllable or an apartment number.
_PADDING_BY_KIND = {
    **dict.fromkeys(["email", "family_name", "secret"], "ab"),
    "street": "/1",
}


def keyed_digest(key: bytes, *parts: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 of the parts joined by newlines."""
    padded_key = (key if len(key) <= 64 else hashlib.sha256(key).digest()).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    message = F.concat_ws("\n", *parts).cast("binary")
    return F.sha2(
        F.concat(outer_key, F.unhex(F.sha2(F.concat(inner_key, message), 256))), 256
    )


def _random_index(seed: Column, position: Column, count: Column) -> Column:
    return F.pmod(F.xxhash64(seed, position), count).cast("int")


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _map_characters(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    return F.array_join(F.transform(_split_characters(text), func), "")


def _match_case(reference: Column, letter: Column) -> Column:
    uppercase = F.when(letter == "ß", "ẞ").otherwise(F.left(F.upper(letter), F.lit(1)))
    return F.when(reference != F.lower(reference), uppercase).otherwise(letter)


def _same_script_letters(letter: Column) -> Column:
    """Return the lowercase and caseless letters in a character's aligned range of 16 code points, which share a script."""
    range_start = F.ascii(letter).bitwiseAND(~15)
    characters = F.transform(
        F.sequence(range_start, range_start + 15),
        lambda code: F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"),
    )
    return F.regexp_replace(F.array_join(characters, ""), r"[^\p{Ll}\p{Lo}]", "")


def _scramble(
    text: Column, seed: Column, alphabets: Sequence[str] = _ALPHABETS
) -> Column:
    """Replace each letter and digit with a pseudorandom one of the same alphabet and case."""

    def replace_character(character: Column, position: Column) -> Column:
        lowercase = F.lower(character)
        known_alphabet = F.get(
            F.filter(
                F.split(F.lit(" ".join(alphabets)), " "),
                lambda letters: letters.contains(lowercase),
            ),
            0,
        )
        fallback_alphabet = F.when(
            lowercase.rlike(r"^[\p{Ll}\p{Lo}]$"), _same_script_letters(lowercase)
        )
        replacement = let(
            F.coalesce(known_alphabet, fallback_alphabet, lowercase),
            lambda choices: F.substring(
                choices, _random_index(seed, position, F.length(choices)) + 1, 1
            ),
        )
        return _match_case(character, replacement)

    return _map_characters(text, replace_character)


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 1, F.translate(digit, _DIGITS, "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return F.aggregate(
        F.transform(_split_characters(F.reverse(digits)), weight_digit),
        F.lit(0),
        lambda total, value: total + value,
    )


def _with_luhn_check_digit(candidate: Column, original: Column) -> Column:
    """Set the last digit so that the number passes the Luhn check if and only if the original does."""
    payload = F.left(candidate, F.length(candidate) - 1)
    return F.concat(
        payload,
        F.pmod(
            _luhn_sum(original) - _luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10)
        ),
    )


def _with_iban_check_digits(candidate: Column) -> Column:
    """Set the check digits after the country code so that the rearranged IBAN equals 1 modulo 97."""
    country = F.left(candidate, F.lit(2))
    account = F.substr(candidate, F.lit(5))
    number = _map_characters(
        F.concat(account, country, F.lit("00")),
        lambda character, _: F.conv(character, 36, 10),
    )
    remainder = F.aggregate(
        _split_characters(number),
        F.lit(0),
        lambda acc, digit: (acc * 10 + digit.cast("int")) % 97,
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)


def _generate_ipv4_address(
    original: Column, seed: Column, is_relaxed: Column
) -> Column:
    """Generate an IPv4 address with the original's digit count per octet, unless the format is relaxed."""

    def generate_octet(octet: Column, position: Column) -> Column:
        digit_count = F.when(is_relaxed, 0).otherwise(F.length(octet))
        min_value = F.get(F.lit([0, 0, 10, 100]), digit_count)
        count = F.get(F.lit([256, 10, 90, 156]), digit_count)
        return (min_value + _random_index(seed, position, count)).cast("string")

    return F.array_join(F.transform(F.split(original, r"\."), generate_octet), ".")


def _next_given_name(key: bytes, name: Column) -> Column:
    """Return the name's successor in a keyed cyclic permutation of names with the same script and gender."""
    names, successors = [], []
    for group in entities.GIVEN_NAMES.values():
        cycle = sorted(
            group.lower().split(),
            key=lambda member: hmac.digest(key, member.encode(), "sha256"),
        )
        names += cycle
        successors += cycle[1:] + cycle[:1]
    return F.map_from_arrays(
        *(F.split(F.lit(" ".join(words)), " ") for words in (names, successors))
    )[name]


def _extract_preserved_part(
    patterns: dict[str, str], kind: Column, identity: Column
) -> Column:
    parts = [
        F.when(kind == name, F.regexp_extract(identity, pattern, 0))
        for name, pattern in patterns.items()
    ]
    return F.coalesce(*parts, F.lit(""))


def _replace_invalid_digits(candidate: Column, kind: Column) -> Column:
    """Replace each digit matched by ``_INVALID_DIGIT_PATTERNS`` with a 2."""
    corrected = [
        F.when(kind == name, F.regexp_replace(candidate, pattern, "2"))
        for name, pattern in _INVALID_DIGIT_PATTERNS.items()
    ]
    return F.coalesce(*corrected, candidate)


def _restore_street_words(candidate: Column, original: Column) -> Column:
    """Restore the street designator from the original address."""
    pattern = F.lit(entities.STREET_WORDS)
    return F.overlay(
        candidate, F.regexp_substr(original, pattern), F.regexp_instr(original, pattern)
    )


def generate_surrogate(
    key: bytes, kind: Column, identity: Column, attempt: Column
) -> Column:
    """Generate a surrogate for an identity, deterministically for a given key and attempt number.

    Type markers are preserved: a number's first digit, an IBAN's country code, a key's prefix, the street
    designator, a name's gendered suffix and the top-level domain. Check digits are recomputed, and an email
    domain always maps to the same surrogate domain. Words and addresses are padded after repeated collisions.
    """
    relaxation_level = F.floor(attempt / _STRICT_ATTEMPTS).cast("int")
    is_hex = kind.isin("secret", "ipv6", "mac") & identity.rlike(r"^[\p{XDigit}:]+$")
    prefix = _extract_preserved_part(_PRESERVED_PREFIXES, kind, identity)
    suffix = _extract_preserved_part(_PRESERVED_SUFFIXES, kind, identity)
    body = F.substring(
        identity,
        F.length(prefix) + 1,
        F.length(identity) - F.length(prefix) - F.length(suffix),
    )
    padding = F.coalesce(
        *(F.when(kind == name, pad) for name, pad in _PADDING_BY_KIND.items()),
        F.lit(""),
    )
    body = F.concat(body, F.repeat(padding, relaxation_level))
    domain, tld = (F.regexp_extract(suffix, r"(.*)(\..*)", group) for group in (1, 2))
    new_domain = let(keyed_digest(key, domain), lambda seed: _scramble(domain, seed))
    new_suffix = F.when(kind == "email", F.concat(new_domain, tld))

    def generate_candidate(seed: Column) -> Column:
        scrambled = F.when(is_hex, _scramble(body, seed, _HEX)).otherwise(
            _scramble(body, seed)
        )
        return F.when(
            kind == "ipv4", _generate_ipv4_address(identity, seed, relaxation_level > 0)
        ).otherwise(F.concat(prefix, scrambled, new_suffix.otherwise(suffix)))

    def apply_format_rules(candidate: Column) -> Column:
        corrected = F.when(kind == "card", _with_luhn_check_digit(candidate, identity))
        corrected = corrected.when(kind == "iban", _with_iban_check_digits(candidate))
        corrected = corrected.when(
            kind == "street",
            _restore_street_words(_replace_invalid_digits(candidate, kind), identity),
        )
        return corrected.when(
            kind == "given_name", _next_given_name(key, identity)
        ).otherwise(_replace_invalid_digits(candidate, kind))

    return let(
        let(keyed_digest(key, kind, identity, attempt), generate_candidate),
        apply_format_rules,
    )


def match_mention_format(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Apply a mention's country code, separators and capitalization to a surrogate."""
    country_code = entities.country_code(mention, kind)
    body = F.substr(mention, F.length(country_code) + 1)

    def replace_character(character: Column, position: Column) -> Column:
        replacement = F.substring(
            surrogate,
            F.length(entities.strip_formatting(F.left(body, position + 1), kind)),
            1,
        )
        is_separator = entities.strip_formatting(character, kind) == ""
        return F.when(is_separator, character).otherwise(
            _match_case(character, replacement)
        )

    overflow = F.substr(surrogate, F.length(entities.strip_formatting(body, kind)) + 1)
    return F.concat(
        country_code,
        _map_characters(body, replace_character),
        F.when(mention == F.upper(mention), F.upper(overflow)).otherwise(overflow),
    )
