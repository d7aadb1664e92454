"""Detect, classify and canonicalize mentions of personally identifiable information (PII).

A single fixed regex extracts the *candidates* from each text: values with a recognizable format, and
capitalized words. A word is a mention if the text introduces it as a name. All regex quantifiers are bounded
and names are looked up by binary search, so even a directory of people is scanned in roughly linear time.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.functions.columns import let

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Amelie Ana Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma
        Greta Hannah Helen Ingrid Isabel Jane Jennifer Jessica Julia Karen Katrin Laura Linda Lisa Lucía Margaret
        Maria Marie Mary Monika Nancy Olivia Patricia Petra Sabine Sarah Sofía Sophie Susan Ursula""",
    (
        "latin",
        "male",
    ): """Alejandro Andreas Andrew Anthony Antonio Carlos Charles Daniel David Diego Edward François
        George Hans Henry Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus Luis Manuel Matthew Michael
        Miguel Nicolas Pablo Paul Peter Philippe Pierre Richard Robert Stefan Steven Thomas William Wolfgang""",
    (
        "cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ("greek", "female"): "Αγγελική Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία Σοφία",
    ("greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος",
}
# Honorifics; a capitalized word that follows one is treated as a name.
_TITLES = r"(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Mlle|Señor|Señora|Sr|Sra|Господин|Госпожа)\.?"
# Provider-specific access key prefixes.
KEY_PREFIXES = r"(?:AKIA|AIza|gh[opsu]_|sk-|[ps]k_live_|xox[abp]-)"
# Street types, split by language because their position in an address differs.
_ENGLISH_STREET = r"(?:Street|Avenue|Road|Boulevard|Lane|Drive|Terrace|St|Ave|Rd|Blvd)"
_FRENCH_STREET = (
    r"(?i:rue|avenue|boulevard|impasse|allée|quai) (?:de la |de l'|des? |du |d')?"
)
_GERMAN_STREET = r"(?:straße|strasse|gasse|allee|platz)"
_SPANISH_STREET = r"(?:Calle|Avenida|Paseo) (?:de la |del? )?"
STREET_WORDS = rf"(?i) {_ENGLISH_STREET}$| {_FRENCH_STREET}|{_GERMAN_STREET} (?=\d)|^{_SPANISH_STREET}"

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}"
_SECRET_ASSIGNMENT = (
    r"""(?<=["'])(?<=(?i:token|secret|password|api[_-]?key)["']? ?[=:] ?.)"""
)
_NAME = r"(?:O'|Ma?c)?\p{Lu}\p{Ll}{1,40}+"
_WORD = r"(?:O')?\p{Lu}\p{L}{1,90}+"
_HEX_BYTE = r"\p{XDigit}{2}"
_HOUSE = r"[1-9]\d{0,4}+[a-zA-Z]?"
_STREET_NAME = rf"{_NAME}(?:[ -]{_NAME}){{0,2}}"
_STREETS = [
    rf"{_HOUSE} {_STREET_NAME} {_ENGLISH_STREET}",
    rf"{_HOUSE},? {_FRENCH_STREET}{_STREET_NAME}",
    rf"{_NAME}(?= \d)(?<=\p{{L}}{{3}}{_GERMAN_STREET}) {_HOUSE}",
    rf"{_SPANISH_STREET}{_STREET_NAME},? {_HOUSE}",
]

# If several patterns match at the same position, the first takes precedence.
_PATTERNS = {
    "email": r"(?:[Oo]')?[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,254}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "ipv4": rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "ipv6": rf"(?=[23fF]\w\w\w:)(?:(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{1,6}}(?::{_HEXTET}){{1,6}})",
    "mac": rf"(?={_HEX_BYTE}:)(?<!\b{_HEX_BYTE}:){_HEX_BYTE}(?::{_HEX_BYTE}){{5}}(?!:{_HEX_BYTE})",
    "card": r"(?=\d)(?<!\d\.)(?:\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
    "iban": r"[A-Z]{2}\d{2} ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d{1,3}(?:[ -]?\d){7,12}",
    "street": "|".join(_STREETS),
    # An assigned secret includes its closing quote, which distinguishes it from a word.
    "secret": rf"""\p{{XDigit}}{{32,512}}+|{KEY_PREFIXES}[\w-]{{16,512}}+|{_SECRET_ASSIGNMENT}[^\s"']{{8,512}}+["']""",
}
_CANDIDATE = (
    rf"""{_START}(?:{'|'.join(_PATTERNS.values())}|{_WORD})(?:{_END}|(?<=["']))"""
)
# Entity kinds in which spaces and punctuation are only formatting.
_NUMERIC_KINDS = ["card", "iban", "ssn", "phone"]
_COUNTRY_CODE = r"^\+(?:\d{1,3}(?=\D)|[17]|\d\d)"


def _given_names() -> list[str]:
    return " ".join(GIVEN_NAMES.values()).split()


def _extract_name_words(text: Column) -> Column:
    """Extract the distinct words of person names, detected by a title or by a known given name plus another name."""
    name_trigger = rf"(?:{_TITLES} ){{1,3}}|(?=(?:{'|'.join(_given_names())}) {_NAME})"
    # A cheap check for two capitalized words avoids evaluating the given-name list at most positions.
    prefilter = rf"(?=\p{{Lu}}){_START}(?=\p{{L}}{{1,40}}+\.? \p{{Lu}})"
    person_pattern = (
        rf"{prefilter}(?:{name_trigger})({_NAME}(?:[ -]{_NAME}){{0,2}}){_END}"
    )
    person_names = F.regexp_extract_all(text, F.lit(person_pattern), 1)
    return F.array_distinct(
        F.flatten(F.transform(person_names, lambda name: F.split(name, "[ -]")))
    )


def _is_capitalized_word(candidate: Column) -> Column:
    """Check whether a candidate is a capitalized word rather than a value such as a letters-only access key."""
    return candidate.rlike(f"^(?!(?:{_PATTERNS['secret']})$){_WORD}$")


def _is_in_sorted_array(word: Column, sorted_words: Column) -> Column:
    """Check whether a sorted array contains a word, using binary search."""

    def search_step(index: Column, bit: Column) -> Column:
        next_index = index + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_words, next_index) <= word, next_index).otherwise(
            index
        )

    bits = F.sequence(F.length(F.bin(F.size(sorted_words))) - 1, F.lit(0), F.lit(-1))
    return (F.size(sorted_words) > 0) & (
        F.get(sorted_words, F.aggregate(bits, F.lit(0), search_step)) == word
    )


def extract_mentions(text: Column) -> Column:
    """Extract each ``mention`` and its ``position`` among the candidates. Names also match alone or in uppercase."""
    candidates = F.transform(
        F.regexp_extract_all(text, F.lit(_CANDIDATE), 0),
        lambda candidate, position: F.struct(
            position.alias("position"), candidate.alias("mention")
        ),
    )

    def filter_candidates(names: Column) -> Column:
        return F.filter(
            candidates,
            lambda match: ~_is_capitalized_word(match.mention)
            | _is_in_sorted_array(match.mention, names),
        )

    name_variants = F.flatten(
        F.transform(
            _extract_name_words(text), lambda name: F.array(name, F.upper(name))
        )
    )
    return let(F.sort_array(name_variants), filter_candidates)


def split_after_candidates(text: Column) -> Column:
    """Split the text after each candidate, so the segment at a mention's ``position`` ends with that mention."""
    return F.regexp_extract_all(text, F.lit(rf"(?s:.*?)(?:{_CANDIDATE}|\z)"), 0)


def classify_mention(mention: Column) -> Column:
    """Return the entity kind: a key of ``_PATTERNS``, ``given_name`` or ``family_name``."""
    pattern_cases = [
        F.when(mention.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in _PATTERNS.items()
    ]
    name_case = F.when(F.initcap(mention).isin(_given_names()), "given_name")
    return F.coalesce(
        *pattern_cases,
        name_case.when(_is_capitalized_word(mention), "family_name").otherwise(
            "secret"
        ),
    )


def country_code(mention: Column, kind: Column) -> Column:
    """Return a phone number's country code, which is not identifying, or an empty string for other kinds."""
    return F.when(
        kind == "phone", F.regexp_extract(mention, _COUNTRY_CODE, 0)
    ).otherwise("")


def strip_formatting(text: Column, kind: Column) -> Column:
    """Strip digit separators (numeric kinds) or quotes (secrets) from a full or partial mention."""
    stripped = F.when(kind.isin(_NUMERIC_KINDS), F.translate(text, " .-()", ""))
    return stripped.when(kind == "secret", F.translate(text, "\"'", "")).otherwise(text)


def canonicalize_mention(mention: Column, kind: Column) -> Column:
    """Return the canonical form shared by all variants of an entity. Only secrets are case-sensitive."""
    stripped = strip_formatting(
        F.substr(mention, F.length(country_code(mention, kind)) + 1), kind
    )
    return F.when(kind == "secret", stripped).otherwise(F.lower(stripped))
