"""Statistical randomness tests for tokens, implemented as column expressions.

The null hypothesis is that the token's symbols are independent and uniform over the alphabet of
its encoding. Each test gives a z-score (Knuth, The Art of Computer Programming, section 3.3.2).
"""

import math
import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    cbrt,
    coalesce,
    create_map,
    exp,
    greatest,
    least,
    lit,
    position,
    regexp_count,
    replace,
    signum,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from linktime.llm.expressions import split_characters, let

# The symbols of each encoding in order of value, smallest alphabet first.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}

_SYMBOL_CLASSES = ("[0-9]", "[a-z]", "[A-Z]", "[^0-9A-Za-z]")
_TESTS = ("symbols", "classes", "runs", "serial")


def detect_encoding(token: Column) -> Column:
    """Return the encoding with the smallest alphabet that covers the token, or null if none does."""
    return coalesce(
        *(
            when(token.rlike(rf"\A[{re.escape(alphabet)}]+\z"), name)
            for name, alphabet in ALPHABETS.items()
        )
    )


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """Return a struct of z-scores for a token of at least two symbols.

    ``symbols`` is a chi-squared test of symbol frequencies. Short tokens have few repeats whether
    or not they are random, so ``classes`` applies the same test to digits, lowercase letters,
    uppercase letters and punctuation. ``runs`` counts transitions between the two halves of the
    alphabet, and ``serial`` measures the correlation between adjacent values.
    """
    length = F.length(token).cast("double")

    def compute_z_scores(alphabet: Column) -> Column:
        alphabet_size = F.length(alphabet).cast("double")

        def chi_squared_term(observed: Column, probability: Column) -> Column:
            return try_divide(
                F.pow(observed - length * probability, 2), length * probability
            )

        symbol_terms = transform(
            split_characters(alphabet),
            lambda symbol: chi_squared_term(
                length - F.length(replace(token, symbol)), 1 / alphabet_size
            ),
        )
        class_terms = [
            chi_squared_term(
                regexp_count(token, pattern),
                regexp_count(alphabet, pattern) / alphabet_size,
            )
            for pattern in map(lit, _SYMBOL_CLASSES)
        ]
        midpoint = (alphabet_size + 1) / 2
        centered = transform(
            split_characters(token),
            lambda symbol: position(symbol, alphabet) - midpoint,
        )

        def build_score_struct(products: Column) -> Column:
            sqrt_n_pairs = sqrt(length - 1)
            return struct(
                let(symbol_terms, _chi_squared_z).alias("symbols"),
                let(array_compact(array(class_terms)), _chi_squared_z).alias("classes"),
                (-_array_sum(transform(products, signum)) / sqrt_n_pairs).alias("runs"),
                (
                    _array_sum(products)
                    / (sqrt_n_pairs * (alphabet_size * alphabet_size - 1) / 12)
                ).alias("serial"),
            )

        return let(let(centered, _adjacent_products), build_score_struct)

    alphabets = create_map(*(lit(part) for pair in ALPHABETS.items() for part in pair))
    return let(alphabets[encoding], compute_z_scores)


def p_value(z_scores: Column) -> Column:
    """Return the two-sided, Bonferroni-corrected p-value for ``run_randomness_tests`` scores."""

    def normal_tail_probability(z: Column) -> Column:
        # Approximation by Börjesson and Sundberg (1979), within 0.3% over the entire tail.
        density = exp(-z * z / 2) / math.sqrt(2 * math.pi)
        return density / (0.661 * z + 0.339 * sqrt(z * z + 5.51))

    max_abs_z = let(
        z_scores, lambda scores: greatest(*(F.abs(scores[test]) for test in _TESTS))
    )
    return least(lit(1.0), 2 * len(_TESTS) * let(max_abs_z, normal_tail_probability))


def _chi_squared_z(deviations: Column) -> Column:
    """Sum the chi-squared terms and convert to a z-score with the Wilson-Hilferty transformation."""
    dof = size(deviations) - 1
    variance = 2 / (9 * dof)
    return (cbrt(_array_sum(deviations) / dof) - 1 + variance) / sqrt(variance)


def _adjacent_products(values: Column) -> Column:
    n_pairs = size(values) - 1
    return zip_with(
        F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs), lambda a, b: a * b
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)
