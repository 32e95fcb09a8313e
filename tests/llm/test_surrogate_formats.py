"""All names, addresses and account numbers in this module are synthetic test data."""

import ipaddress
import re
import unicodedata

import pytest

from linktime.llm.surrogates import pseudonymize_pii
from tests.llm.samples import documents

TEXTS = {
    "accounts": "DE00 1234 5678 0000 1111 22 or DE00123456780000111122, not GB00TEST12345612345678",
    "devices": "2001:db8:0:1:2:3:4:5, 2001:db8::ff01, 2001:DB8::FF01 and 00:00:5e:00:53:af",
    "scripts": "用户@例子.test, מישהו@דוגמה.test, 사용자@예시.test",
    "introduced": "My name is Zorvan Quill. Ask Quill. Ich heiße Dr. Ombrecht.",
    "clean": "At 12:30:45, std::abs gave AB12 3456; my name is not listed.",
}


@pytest.fixture(scope="module")
def replaced(spark):
    docs = documents(spark, enumerate(TEXTS.values()))
    rows = pseudonymize_pii(docs, "made-up key").orderBy("doc_id").collect()
    return dict(zip(TEXTS, rows, strict=True))


def span_values_of_kind(row, kind):
    return [row.text[span.start : span.end] for span in row.spans if span.kind == kind]


def test_iban_surrogates_preserve_format_and_have_valid_check_digits(replaced):
    row = replaced["accounts"]
    spaced_iban, compact_iban, gb_iban = span_values_of_kind(row, "iban")
    assert spaced_iban.replace(" ", "") == compact_iban
    assert re.sub(r"\d", "0", row.text) == re.sub(r"\d", "0", TEXTS["accounts"])
    for iban in (compact_iban, gb_iban):
        assert iban[8:] not in TEXTS["accounts"]
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )


def test_ipv6_and_mac_surrogates_are_valid_addresses(replaced):
    full_ipv6, compressed_ipv6, uppercase_ipv6 = span_values_of_kind(
        replaced["devices"], "ipv6"
    )
    (mac_address,) = span_values_of_kind(replaced["devices"], "mac")
    assert ipaddress.IPv6Address(full_ipv6) != ipaddress.IPv6Address(compressed_ipv6)
    assert uppercase_ipv6 == compressed_ipv6.upper() != compressed_ipv6
    assert re.fullmatch("[0-9a-f]{2}(:[0-9a-f]{2}){5}", mac_address)
    assert not any(
        surrogate in TEXTS["devices"]
        for surrogate in (full_ipv6, compressed_ipv6, mac_address)
    )


def test_surrogates_preserve_unicode_script(replaced):
    def get_scripts(text):
        return [unicodedata.name(char).split()[0] for char in text]

    row = replaced["scripts"]
    assert get_scripts(row.text) == get_scripts(TEXTS["scripts"])
    assert [
        surrogate in TEXTS["scripts"] for surrogate in span_values_of_kind(row, "email")
    ] == [False] * 3


def test_detects_unlisted_names_after_introduction_phrases(replaced):
    text = replaced["introduced"].text
    assert re.fullmatch(r"My name is \w+ (\w+)\. Ask \1\. Ich heiße Dr\. \w+\.", text)
    assert not re.search("Zorvan|Quill|Ombrecht", text)


def test_times_and_code_are_unchanged(replaced):
    assert (replaced["clean"].text, replaced["clean"].spans) == (TEXTS["clean"], [])
