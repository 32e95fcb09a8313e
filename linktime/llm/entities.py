"""Column expressions for detecting personally identifiable information (PII) in text.

A *mention* is a matched text span. All mentions of an entity share one *normalized value*,
regardless of case and punctuation. Each word of a person's name is a separate mention.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    flatten,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    transform,
    when,
)

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9A-Fa-f]"
_HEXTET = f"{_HEX}{{1,4}}+"

# Regexes for structured PII types, in order of precedence.
PII_PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
    "ipv4": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "ipv6": rf"(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}",
    "mac": rf"{_HEX}{{2}}(?::{_HEX}{{2}}){{5}}",
    "iban": r"[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    "card": r"\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
    r"|\+\d(?:\)?[ -]?\(?\d){7,14}(?!\.\d)",
}
GIVEN_NAME = "given_name"
FAMILY_NAME = "family_name"
DIGIT_KINDS = ("iban", "card", "ssn", "phone")
HEX_KINDS = ("ipv6", "mac")

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): "Alice Anna Barbara Camille Carmen Charlotte Claire Elizabeth Emily Emma "
    "Hannah Isabel Jane Jennifer Julia Karen Laura Linda Lisa Lucia Maria Marie Mary Monika Olivia "
    "Patricia Sarah Sofia Sophie Susan",
    (
        "Latin",
        "male",
    ): "Andrew Antonio Bob Carlos Charles Daniel David Diego Felix George Hans "
    "Henry Jacques James John José Juan Klaus Louis Lukas Michael Miguel Pablo Paul Peter Pierre "
    "Richard Robert Thomas William",
    (
        "Cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Павел Сергей Юрий",
    ("Greek", "female"): "Άννα Βασιλική Γεωργία Δήμητρα Ελένη Κατερίνα Μαρία Σοφία",
    (
        "Greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
}

# Honorifics that precede a name.
TITLES = "Dr Frau Herr Madame Miss Mlle Mme Monsieur Mr Mrs Ms Mx Prof Señor Señora Sr Sra Srta"

# Self-introduction phrases that precede a name.
NAME_INTRO_PATTERN = (
    "my name is|mein Name ist|ich heiße|je m'appelle|me llamo|меня зовут"
)

_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names.split()]
_BEFORE = r"(?<![\p{L}\p{N}])"
_AFTER = r"(?![\p{L}\p{N}])"
_STRUCTURED_PII_PATTERN = "|".join(PII_PATTERNS.values())
_NAME_WORD_PATTERN = r"(?:\p{Lu}')?\p{Lu}\p{Ll}{1,30}(?:-?\p{Lu}\p{Ll}{1,30})?"
_TITLE_PATTERN = rf"(?:(?:{'|'.join(TITLES.split())})\.? )"
_PERSON_PATTERN = (
    rf"(?:(?iu:{NAME_INTRO_PATTERN}) {_TITLE_PATTERN}{{0,3}}+|(?=\p{{Lu}})(?:{_TITLE_PATTERN}{{1,3}}+"
    rf"|(?=(?:{'|'.join(_ALL_GIVEN_NAMES)}) {_NAME_WORD_PATTERN})))({_NAME_WORD_PATTERN}(?: {_NAME_WORD_PATTERN}){{0,2}})"
)
_COUNTRY_CODE_PATTERN = r"^\+(?:\d{1,3}(?=\D)|\d)"


def contains_pii(text: Column) -> Column:
    """Return whether the text contains PII. Null text returns false."""
    return coalesce(
        text.rlike(f"{_BEFORE}(?:{_STRUCTURED_PII_PATTERN}|{_PERSON_PATTERN}){_AFTER}"),
        lit(False),
    )


def build_mention_pattern(text: Column) -> Column:
    """Build a regex that matches all PII mentions in the text.

    Person names are detected by a title, an introduction phrase or a known given name. Each word of
    a detected name then matches anywhere in the text, even on its own.
    """
    person_names = regexp_extract_all(
        text, lit(f"{_BEFORE}{_PERSON_PATTERN}{_AFTER}"), 1
    )
    name_words = array_distinct(
        flatten(transform(person_names, lambda name: split(name, " ")))
    )
    # Sort descending so that a compound name is tried before its prefix.
    alternatives = concat_ws(
        "|", lit(_STRUCTURED_PII_PATTERN), sort_array(name_words, asc=False)
    )
    return concat(lit(f"{_BEFORE}(?:"), alternatives, lit(f"){_AFTER}"))


def classify_mention(mention: Column) -> Column:
    """Return the entity type: a ``PII_PATTERNS`` key, or else ``given_name`` or ``family_name``."""
    pattern_matches = (
        when(mention.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in PII_PATTERNS.items()
    )
    return coalesce(
        *pattern_matches,
        when(mention.isin(_ALL_GIVEN_NAMES), GIVEN_NAME),
        lit(FAMILY_NAME),
    )


def extract_country_code(mention: Column) -> Column:
    """Return a phone number's country code (treated as part of its format), or an empty string."""
    return regexp_extract(mention, _COUNTRY_CODE_PATTERN, 0)


def normalize_mention(mention: Column, kind: Column) -> Column:
    """Strip punctuation and the dialing code from numeric mentions, and lowercase all others."""
    stripped = regexp_replace(mention, f"{_COUNTRY_CODE_PATTERN}|[^0-9A-Z]", "")
    return when(kind.isin(*DIGIT_KINDS), stripped).otherwise(lower(mention))
