"""All keys, tokens and passwords in this module are synthetic test data."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col, lit

from linktime.llm import queries
from linktime.llm.randomness import ALPHABETS, run_randomness_tests, detect_encoding
from tests.llm.samples import documents

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
SECRET_PATTERNS = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 12),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile("[0-9a-f]+"), 0, 16),
]

NON_RANDOM_STRINGS = [
    "AbstractSingletonProxyFactoryBean",
    "getUserAccountByIdentifierOrDefault",
    "src/main/resources/version2/index",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1",
    "Donaudampfschifffahrtsgesellschaft",
    "2024-01-15_quarterly_report_final",
]


def key(seed, encoding, length):
    return "".join(random.Random(seed).choices(ALPHABETS[encoding], k=length))


def reference_secret_scan(text):
    spans = sorted(
        (match.start(), rank, match.end(), kind)
        for rank, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, end, kind in spans
    )
    counts = (sum(span[-1] == kind for span in spans) for kind, *_ in SECRET_PATTERNS)
    return *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


@pytest.mark.parametrize(
    ("test", "token"),
    [
        ("symbols", "00ff0f0ff0f000ffff00f0f0"),
        ("classes", "ThisIsNotRandomButHasManyDifferentLetters"),
        ("runs", "0819a2b3c4d5e6f708192a3b4c5d6e7f"),
        ("serial", "0123456789abcdeffedcba9876543210"),
    ],
)
def test_each_randomness_test_detects_its_target_pattern(spark, test, token):
    scores = (
        spark.range(1)
        .select(run_randomness_tests(lit(token), detect_encoding(lit(token))))
        .first()[0]
    )
    assert abs(scores[test]) > 4


def test_scores_of_random_tokens_are_standard_normal(spark):
    docs = documents(spark, [(n, key(n, "base64", 200)) for n in range(300)])
    scores = (
        docs.select(run_randomness_tests(col("text"), lit("base64")).alias("z"))
        .toArrow()
        .flatten()
    )
    for values in scores.columns:
        assert (
            abs(values.to_numpy().mean()) < 0.2
            and 0.85 < values.to_numpy().std() < 1.15
        )
