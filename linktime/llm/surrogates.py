"""Pseudonymize PII with format-preserving surrogates, using only DataFrame functions.

Each distinct entity in the corpus gets a surrogate derived from a keyed hash. A candidate that
collides with a real value or another entity's surrogate is regenerated. As a result, all mentions
of an entity map to the same surrogate within and across documents, distinct entities stay
distinct, and guesses cannot be verified without the key.

Only documents that contain PII are materialized or shuffled. The intermediate tables under
``spark.checkpoint.dir`` contain real values and need the same protection as the input.
"""

import hashlib
import hmac
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    explode,
    format_string,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    str_to_map,
    struct,
    substr,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from linktime.functions.numbers import quoted
from linktime.llm import entities
from linktime.llm.documents import TEXT_CODEC
from linktime.llm.expressions import split_characters, let, cumulative_sums
from linktime.sources.scratch import WorkFolder, materialize

# (character class, replacement alphabet) pairs for digits and each script's vowels and other letters.
_REPLACEMENT_ALPHABETS = (
    ("[0-9]", "0123456789"),
    ("[aeiouyà-æè-ïò-öø-ü]", "aeiou"),
    (r"\p{IsLatin}", "bcdfghjklmnprstvwz"),
    ("[аеёиоуыэюя]", "аеиоуя"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфхш"),
    ("[αάεέηήιίοόυύωώ]", "αεηιου"),
    (r"\p{IsGreek}", "βγδζθκλμνξπρστφχ"),
    (r"\p{IsHebrew}", "בגדהזחטכלמנסעפקרשת"),
    (r"\p{IsArabic}", "بتجحدرسشعفقكلمنه"),
    (r"\p{IsDevanagari}", "कखगचजटतदनपबमयरलवसह"),
    (r"\p{IsThai}", "กขคงจชดตทนบปพมรลวส"),
    (r"\p{IsHangul}", "가나도라민서수영우재준지하현"),
    (r"\p{IsHiragana}", "あかきこさしたなのはまみゆり"),
    (r"\p{IsKatakana}", "アカキコサシタナノハマミユリ"),
    (r"\p{IsHan}", "丁中何周安山文方明林江田石金高"),
    (r"[\p{L}\p{N}]", "bcdfghjklmnprstvwz"),
)
_HEX_REPLACEMENT_ALPHABETS = (("[0-9]", "0123456789"), ("[a-f]", "abcdef"))

# Family name suffixes that mark gender in Slavic languages and Greek.
_GENDERED_SUFFIX_PATTERN = (
    "(?<=..)(?:[oe]v[aá]?|sk[aiy]|[ое]ва?|ина?|ая|[иыо]й|[οόηήαά]ς|ο[υύ])$"
)

_ENTITY_KEY = ["kind", "identity"]
_SURROGATE_KEY = ["kind", "surrogate"]

# Each entity gets one candidate in the first pass and this many in later passes. If it still
# collides after the format-preserving passes, each further pass adds one character to its surrogate.
_CANDIDATES_PER_PASS = 16
_FORMAT_PRESERVING_PASSES = 4
_MAX_PASSES = 32


def pseudonymize_pii(docs: DataFrame, secret: str) -> DataFrame:
    """Replace PII in ``text`` with surrogates and add ``spans`` of ``start``, ``end`` and ``kind``.

    Numbers keep their punctuation, country code and card network, and card numbers and IBANs get
    valid check digits. Names keep their script, gender and case; given names are permuted within
    their list. Span offsets are in code points of the new text, with an exclusive end.

    Text that is null, empty or free of PII is unchanged. Other columns pass through, except that an
    existing ``spans`` column is replaced. Duplicate rows are preserved and get identical output.
    """
    other_columns = [
        name for name in docs.columns if name.lower() not in ("text", "spans")
    ]
    has_pii = entities.contains_pii(docs["text"])
    pattern = col("pattern")
    pii_docs = (
        docs.filter(has_pii)
        .select(
            struct(*map(quoted, other_columns), lit(0).alias("text")).alias("rest"),
            "text",
            entities.build_mention_pattern(col("text")).alias("pattern"),
            monotonically_increasing_id().alias("serial"),
        )
        .select(
            *("serial", "rest"),
            split("text", pattern).alias("gaps"),
            regexp_extract_all("text", pattern, 0).alias("mentions"),
        )
    )
    pii_docs = materialize(pii_docs, "personal-data", compression=TEXT_CODEC)

    segments = zip_with(
        "gaps", "new.text", lambda gap, new_text: concat_ws("", gap, new_text)
    )
    end_offsets = F.slice(cumulative_sums(transform(segments, length)), 1, size("new"))

    def build_span(replacement: Column, end: Column) -> Column:
        start = end - length(replacement["text"])
        return struct(
            start.alias("start"), end.alias("end"), replacement["kind"].alias("kind")
        )

    rewritten = pii_docs.join(
        _build_replacements(pii_docs, secret).hint("merge"), "serial"
    ).select(
        *(col("rest")[name].alias(name) for name in other_columns),
        concat_ws("", segments).alias("text"),
        zip_with("new", end_offsets, build_span).alias("spans"),
    )
    empty_spans = array().cast(rewritten.schema["spans"].dataType)
    return docs.filter(~has_pii).withColumn("spans", empty_spans).unionByName(rewritten)


def build_surrogate_table(mentions: DataFrame, secret: str) -> DataFrame:
    """Assign each distinct ``kind`` and ``identity`` a ``surrogate``, unique within its kind."""
    with WorkFolder(mentions.sparkSession, "surrogates") as work:
        pending = work.save(mentions.select(_ENTITY_KEY).distinct())
        real_values = pending.filter(col("kind") != entities.GIVEN_NAME).toDF(
            *_SURROGATE_KEY
        )
        assigned: list[DataFrame] = []
        for attempt in range(_MAX_PASSES):
            reserved = reduce(
                DataFrame.union,
                (df.select(_SURROGATE_KEY) for df in assigned),
                real_values,
            )
            accepted = (
                _generate_candidates(pending, secret, attempt)
                .join(reserved, _SURROGATE_KEY, "left_anti")
                .groupBy(_ENTITY_KEY)
                .agg(min_by("surrogate", "draw").alias("surrogate"))
                .groupBy(_SURROGATE_KEY)
                .agg(F.min("identity").alias("identity"))
            )
            assigned.append(work.save(accepted))
            pending, num_pending = work.save_and_count(
                pending.join(assigned[-1], _ENTITY_KEY, "left_anti")
            )
            if not num_pending:
                return materialize(reduce(DataFrame.union, assigned), "surrogates")
    raise RuntimeError(f"no free surrogates are left for {num_pending} entities")


def _build_replacements(pii_docs: DataFrame, secret: str) -> DataFrame:
    """Collect each mention's replacement text and kind into ``new``, in order, per ``serial``."""
    mention = col("mention")
    kind = col("kind")
    surrogate = col("surrogate")
    mentions = (
        pii_docs.select("serial", posexplode("mentions").alias("place", "mention"))
        .withColumn("kind", entities.classify_mention(mention))
        .withColumn("identity", entities.normalize_mention(mention, kind))
    )
    text = when(
        kind.isin(*entities.DIGIT_KINDS), _replace_digits(mention, surrogate)
    ).otherwise(_match_case(mention, surrogate))
    replacements = sort_array(collect_list(struct("place", "kind", text.alias("text"))))
    with_surrogates = mentions.join(
        build_surrogate_table(mentions, secret), _ENTITY_KEY
    )
    return with_surrogates.groupBy("serial").agg(replacements.alias("new"))


def _generate_candidates(pending: DataFrame, secret: str, attempt: int) -> DataFrame:
    """Generate candidate surrogates for each pending entity, numbered by ``draw``."""
    kind = col("kind")
    identity = col("identity")
    seed = col("seed")
    message = concat_ws(
        "\n", lit(_keyed(secret, "inner")), lit(attempt), "draw", *_ENTITY_KEY
    )
    keyed_hash = sha2(concat(lit(_keyed(secret, "outer")), sha2(message, 256)), 256)

    padding = max(0, attempt + 1 - _FORMAT_PRESERVING_PASSES)
    template = concat(repeat(left(identity, lit(1)), padding), identity)
    surrogate = (
        when(kind == entities.GIVEN_NAME, _build_given_name_mapping(secret)[identity])
        .when(
            kind == entities.FAMILY_NAME,
            _randomize_stem(template, _GENDERED_SUFFIX_PATTERN, seed),
        )
        .when(kind == "email", _randomize_stem(template, r"\.[^.]+$", seed))
        .when(
            kind == "ipv4",
            _generate_ipv4_address(identity, seed, keep_widths=not padding),
        )
        .when(
            kind.isin(*entities.HEX_KINDS),
            _randomize_characters(template, seed, _HEX_REPLACEMENT_ALPHABETS),
        )
        .when(kind == "iban", _generate_iban(identity, seed))
        .when(kind == "card", _generate_card_number(template, seed))
        .otherwise(_randomize_characters(template, seed))
    )
    draws = lit(list(range(_CANDIDATES_PER_PASS if attempt else 1)))
    seeded = pending.withColumn("draw", explode(draws)).withColumn("seed", keyed_hash)
    return seeded.select(*_ENTITY_KEY, "draw", surrogate.alias("surrogate"))


def _keyed(secret: str, message: str) -> str:
    return hmac.new(secret.encode(), message.encode(), hashlib.sha256).hexdigest()


def _hash_to_index(seed: Column, position: Column, upper_bound: Column | int) -> Column:
    return pmod(xxhash64(seed, position), lit(upper_bound)).cast("int")


def _build_given_name_mapping(secret: str) -> Column:
    """Map each name to the next in a keyed ordering of its list, avoiding self-maps and collisions."""
    pairs = []
    for names in entities.GIVEN_NAMES.values():
        ordered = sorted(names.lower().split(), key=lambda name: _keyed(secret, name))
        pairs += zip(ordered, [*ordered[1:], ordered[0]], strict=True)
    return str_to_map(lit(",".join(map(":".join, pairs))))


def _randomize_characters(
    text: Column,
    seed: Column,
    alphabets: Sequence[tuple[str, str]] = _REPLACEMENT_ALPHABETS,
) -> Column:
    """Randomize each letter and digit within its character class, preserving punctuation."""

    def randomize(character: Column, position: Column) -> Column:
        matches = (
            when(character.rlike(pattern), alphabet) for pattern, alphabet in alphabets
        )
        return let(
            coalesce(*matches, character),
            lambda alphabet: substr(
                alphabet, _hash_to_index(seed, position, length(alphabet)) + 1, lit(1)
            ),
        )

    return concat_ws("", transform(split_characters(text), randomize))


def _randomize_stem(text: Column, suffix_pattern: str, seed: Column) -> Column:
    stem = regexp_replace(text, suffix_pattern, "")
    return concat(
        _randomize_characters(stem, seed), regexp_extract(text, suffix_pattern, 0)
    )


def _generate_ipv4_address(original: Column, seed: Column, keep_widths: bool) -> Column:
    def randomize_octet(octet: Column, position: Column) -> Column:
        if not keep_widths:
            return _hash_to_index(seed, position, 256)
        low, high = (
            lit(bounds)[length(octet) - 1] for bounds in ([0, 10, 100], [10, 100, 256])
        )
        return low + _hash_to_index(seed, position, high - low)

    return concat_ws(
        ".", transform(split(original, r"\."), randomize_octet).cast("array<string>")
    )


def _generate_card_number(original: Column, seed: Column) -> Column:
    """Generate a card number with the original network digit and a valid Luhn check digit."""

    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (2 - position % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    def append_check_digit(body: Column) -> Column:
        terms = transform(split_characters(reverse(body)), luhn_term)
        total = aggregate(terms, lit(0), lambda acc, term: acc + term)
        return concat(body, pmod(-total, 10).cast("string"))

    random_digits = _randomize_characters(substr(original, lit(3)), seed)
    return let(concat(left(original, lit(1)), random_digits), append_check_digit)


def _generate_iban(original: Column, seed: Column) -> Column:
    """Randomize an IBAN's trailing digits and recompute its check digits, preserving letters."""

    def mod97_step(acc: Column, symbol: Column) -> Column:
        value = conv(symbol, 36, 10).cast("int")
        return (acc * when(value < 10, 10).otherwise(100) + value) % 97

    def assemble_iban(bban: Column) -> Column:
        country = left(original, lit(2))
        remainder = aggregate(
            split_characters(concat(bban, country, lit("00"))), lit(0), mod97_step
        )
        return concat(country, format_string("%02d", 98 - remainder), bban)

    bank, number = (
        regexp_extract(original, r"^.{4}(.*?)(\d+)$", group) for group in (1, 2)
    )
    return let(concat(bank, _randomize_characters(number, seed)), assemble_iban)


def _replace_digits(mention: Column, surrogate: Column) -> Column:
    """Replace the mention's digits with the surrogate's, appending any extra digits."""
    country_code = entities.extract_country_code(mention)
    digits = regexp_extract_all(surrogate, lit(r"\d"), 0)
    separators = split(substr(mention, length(country_code) + 1), r"\d")
    interleaved = zip_with(
        separators, digits, lambda sep, digit: concat_ws("", sep, digit)
    )
    return concat_ws("", country_code, interleaved)


def _match_case(mention: Column, surrogate: Column) -> Column:
    def copy_case(old: Column, new: Column) -> Column:
        return when(old.rlike(r"\p{Lu}"), upper(new)).otherwise(new)

    return concat_ws(
        "", zip_with(split_characters(mention), split_characters(surrogate), copy_case)
    )
