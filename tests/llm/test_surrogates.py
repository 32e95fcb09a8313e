"""All names, addresses and numbers in this module are synthetic test data."""

import re

import pytest

from linktime.llm.entities import GIVEN_NAMES
from linktime.llm.surrogates import pseudonymize_pii, build_surrogate_table
from linktime.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.samples import documents, make_text, with_clashing_columns

ENTITY_DDL = "kind string, identity string"

TEXTS = {
    "shapes": "😀 Jo.Doe7@mail.example.com, +1 (202) 555-0147, 192.0.2.17, 078-05-1120.",
    "card": "4111 1111 1111 1111 is 4111111111111111",
    "again": "jo.doe7@mail.example.com 202-555-0147",
    "people": "Mary Winter met Mr. Stone and John Winter. Later, Mary thanked Stone.",
    "scripts": "Ольга Петрова, Νίκος Παπαδόπουλος",
    "clean": "Version 4.0 of the General Public License, 1.2.3.4.5, in 2024 for 1,000 users.",
    "long": f"{make_text(1, 20)} 198.51.100.7 " * 1500,
    "empty": "",
    "null": None,
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, text, None, name) for n, (name, text) in enumerate(TEXTS.items())]
    return with_clashing_columns(
        documents(spark, [*rows, rows[0], (None, *rows[0][1:])])
    )


@pytest.fixture(scope="module")
def replaced(docs):
    return pseudonymize_pii(docs, "one key")


@pytest.fixture(scope="module")
def rows(replaced):
    return {row.source: row for row in replaced.collect()}


def surrogate_values(row):
    return [row.text[span.start : span.end] for span in row.spans]


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


def test_surrogates_replace_values_and_preserve_format(rows):
    email, phone, ip_address, _ = surrogates = surrogate_values(rows["shapes"])
    assert [span.kind for span in rows["shapes"].spans] == [
        "email",
        "phone",
        "ipv4",
        "ssn",
    ]
    assert shape(rows["shapes"].text) == shape(TEXTS["shapes"])
    assert not any(surrogate in TEXTS["shapes"] for surrogate in surrogates)
    assert email.endswith(".com") and phone.startswith("+1 (")
    assert all(int(octet) < 256 for octet in ip_address.split("."))


def test_card_surrogate_preserves_network_and_passes_luhn_check(rows):
    spaced, compact = surrogate_values(rows["card"])
    assert (
        spaced.replace(" ", "") == compact != "4111111111111111" and compact[0] == "4"
    )
    weighted_digits = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(compact))
    )
    assert sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0


def test_surrogates_are_consistent_across_documents_and_formats(rows):
    email, phone, *_ = surrogate_values(rows["shapes"])
    assert surrogate_values(rows["again"]) == [
        email.lower(),
        phone[4:].replace(") ", "-"),
    ]


def test_name_surrogates_preserve_gender_script_and_coreference(rows):
    mary, winter, stone, john, *later_mentions = surrogate_values(rows["people"])
    assert later_mentions == [winter, mary, stone]
    assert not {mary, winter, stone, john} & {"Mary", "Winter", "Stone", "John"}
    assert (
        mary in GIVEN_NAMES["Latin", "female"] and john in GIVEN_NAMES["Latin", "male"]
    )

    olga, petrova, nikos, greek_surname = surrogate_values(rows["scripts"])
    assert (
        olga in GIVEN_NAMES["Cyrillic", "female"]
        and nikos in GIVEN_NAMES["Greek", "male"]
    )
    assert re.fullmatch("[А-Я][а-я]{3}ова", petrova) and re.fullmatch(
        "[Α-Ω][α-ω]+ος", greek_surname
    )


def test_edge_case_rows(docs, replaced, rows):
    assert replaced.columns == docs.columns and "Python" not in get_physical_plan(
        replaced
    )
    assert_same_rows(replaced.drop("text", "spans"), docs.drop("text", "spans"))
    assert replaced.select("text").distinct().count() == len(TEXTS)
    for name in ("clean", "empty", "null"):
        assert (rows[name].text, rows[name].spans) == (TEXTS[name], [])
    (ip_address,) = set(surrogate_values(rows["long"]))
    assert (
        rows["long"].text
        == TEXTS["long"].replace("198.51.100.7", ip_address)
        != TEXTS["long"]
    )


def test_surrogates_are_deterministic_per_secret_key(spark, rows):
    entity_df = create_local_dataframe(spark, [("ssn", "078051120")], ENTITY_DDL)
    same_key_ssn, other_key_ssn = (
        build_surrogate_table(entity_df, key).first().surrogate
        for key in ("one key", "other")
    )
    assert (
        same_key_ssn
        == surrogate_values(rows["shapes"])[-1].replace("-", "")
        != other_key_ssn
    )


def test_small_value_space_yields_unique_surrogates_disjoint_from_inputs(spark):
    names = [consonant + vowel for consonant in "bcdfghjklmn" for vowel in "aeiou"]
    entities_df = create_local_dataframe(
        spark, [("family_name", name) for name in names], ENTITY_DDL
    )
    surrogates = [
        row.surrogate for row in build_surrogate_table(entities_df, "key").collect()
    ]
    assert len(surrogates) == len(set(surrogates) - set(names)) == len(names)
    assert {len(name) for name in surrogates} == {2, 3}


def test_empty_input(spark):
    assert pseudonymize_pii(documents(spark, []), "key").collect() == []
