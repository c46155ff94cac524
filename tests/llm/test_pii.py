"""PII pseudonymization tests. All names, addresses, numbers and keys are synthetic."""

import hashlib
import hmac
import ipaddress
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowtide.llm import queries
from rowtide.llm.names import GIVEN_NAMES, flatten_given_names
from rowtide.llm.pii import hmac_sha256, pseudonymize
from tests.llm.support import EDGE_CASE_DOCS, documents, sample

pytestmark = pytest.mark.usefixtures("built_in_functions_only")

KEY = "made-up key"
# Maps each PII value to its entity type and the pattern its surrogate must match.
FORMATS = {
    "Jo.Doe42@mail.example.org": (
        "email",
        r"[A-Z][aeiou]\.[A-Z][aeiou]{2}\d\d@\w{4}\.\w{7}\.org",
    ),
    "192.0.2.17": ("ip_address", r"[12]\d\d\.\d\.\d\.[1-9]\d"),
    "4111 1111 1111 1111": ("card", r"4\d{3} \d{4} \d{4} \d{4}"),
    "378282246310006": ("card", r"3\d{14}"),
    "000-12-3456": ("social_security", r"\d{3}-\d\d-\d{4}"),
    "+1 (202) 555-0147": ("phone", r"\+1 \(\d{3}\) \d{3}-\d{4}"),
    "+44 20 7946 0958": ("phone", r"\+44 \d\d \d{4} \d{4}"),
}
TEXTS = [
    *(f"😀 see {value}." for value in FORMATS),
    "JO.DOE42@MAIL.EXAMPLE.ORG, 4111-1111-1111-1111, 202.555.0147",
    "Maria Quillfeather met Dr. Tom McAxle-Reed. Ms Quillfeather thanked Tom. Quillfeathers fly.",
    "Анна Зубрилова и Иван Зубрилов, Ελένη Τρακαλού",
    "Maria left. Version 1.2.3.4.5 of 2024-01-15 costs 3.141592653589793 or 1234567, see a@b.",
]


@pytest.fixture(scope="module")
def rewritten() -> list:
    return pseudonymize(documents(enumerate(TEXTS)), KEY).orderBy("doc_id").collect()


def luhn_sum(number: str) -> int:
    digits = reversed(re.findall(r"\d", number))
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10


def test_surrogates_preserve_entity_type_and_format(rewritten):
    for row, (value, (entity_type, pattern)) in zip(rewritten, FORMATS.items()):
        (entity,) = row.entities
        assert entity[:3] == (6, 6 + len(value), entity_type)
        assert re.fullmatch(pattern, entity.replacement) and entity.replacement != value
        assert row.text == f"😀 see {entity.replacement}."
        assert entity_type != "card" or luhn_sum(entity.replacement) == luhn_sum(value)


def test_surrogates_are_consistent_across_documents_and_formats(rewritten):
    email, _, card, _, _, phone, _ = (
        row.entities[0].replacement for row in rewritten[:7]
    )
    dotted_phone = ".".join(re.findall(r"\d{3,}", phone))
    assert (
        rewritten[7].text
        == f"{email.upper()}, {card.replace(' ', '-')}, {dotted_phone}"
    )


def test_name_surrogates_preserve_gender_script_and_coreference(rewritten):
    latin_pattern = r"(\w+) (\w{12}) met Dr\. (\w+) [A-Z].[A-Z]...-[A-Z]...\. "
    latin_pattern += r"Ms \2 thanked \3\. Quillfeathers fly\."
    latin_female, surname, latin_male = re.fullmatch(
        latin_pattern, rewritten[8].text
    ).groups()
    assert {latin_female, surname, latin_male}.isdisjoint(
        ["Maria", "Quillfeather", "Tom"]
    )
    non_latin_pattern = r"(\w+) ([А-Я][а-я]{5})ова и (\w+) \2ов, (\w+) [Α-Ω][α-ω]{7}"
    cyrillic_female, stem, cyrillic_male, greek_female = re.fullmatch(
        non_latin_pattern, rewritten[9].text
    ).groups()
    group_by_name = {
        name: group for group, names in GIVEN_NAMES.items() for name in names
    }
    assert stem != "Зубрил" and [
        group_by_name[name]
        for name in (
            latin_female,
            latin_male,
            cyrillic_female,
            cyrillic_male,
            greek_female,
        )
    ] == [group_by_name[name] for name in ("Maria", "Tom", "Анна", "Иван", "Ελένη")]


def test_text_that_only_resembles_pii_is_unchanged(rewritten):
    assert (rewritten[10].text, rewritten[10].entities) == (TEXTS[10], [])


def test_surrogates_depend_on_key_and_edge_case_rows_are_unchanged(rewritten):
    repeated_ips = "192.0.2.17 " * 3_000
    rows = [(None, TEXTS[0]), (None, TEXTS[0]), (None, repeated_ips), *EDGE_CASE_DOCS]
    actual = pseudonymize(documents(rows), "another made-up key").collect()
    assert Counter(row[:2] for row in actual if not row.entities) == Counter(
        EDGE_CASE_DOCS
    )
    first, second, long_text = sorted(
        (row.text for row in actual if row.entities), key=len
    )
    assert first == second != rewritten[0].text
    assert (
        len(long_text) == len(repeated_ips)
        and len(set(long_text.split()) - {"192.0.2.17"}) == 1
    )


def test_surrogates_remain_unique_when_format_values_are_exhausted():
    addresses = [f"{a}.{b}.{c}.{d}" for a, b, c, d in map("{:04}".format, range(6_000))]
    names = [f"{name} Quillfeather" for name in flatten_given_names(GIVEN_NAMES)]
    actual = (
        pseudonymize(documents(enumerate(addresses + names)), KEY)
        .orderBy("doc_id")
        .collect()
    )
    texts = [row.text for row in actual]
    assert len(set(texts)) == len(texts) and set(texts).isdisjoint(addresses + names)
    assert {ipaddress.ip_address(text).version for text in texts[:6_000]} == {4, 6}


def test_query_replaces_all_contact_details_and_card_numbers_in_sample(
    spark, corpus_dir
):
    texts = dict(sample(corpus_dir, "documents", "doc_id", "text"))
    actual = queries.pseudonymized_texts(spark, corpus_dir, KEY).collect()
    pii_pattern = r"[\w.]+@[\w.]+\w|\d{16}|\(\d{3}\) \d{3}-\d{4}|(?:\d+\.){3}\d+"
    assert len(actual) == len(texts) and any(row.n_entities for row in actual)
    for row in actual:
        values = re.findall(pii_pattern, texts[row.doc_id])
        assert row.n_entities == len(values) and not any(
            value in row.text for value in values
        )
        assert re.split(pii_pattern, row.text) == re.split(
            pii_pattern, texts[row.doc_id]
        )


def test_empty_input_returns_no_rows():
    assert pseudonymize(documents([]), KEY).collect() == []


def test_hmac_matches_stdlib_and_empty_key_is_rejected(spark):
    expected = hmac.digest(
        hashlib.sha256(KEY.encode()).digest(), "é".encode(), "sha256"
    )
    assert spark.range(1).select(hmac_sha256(KEY, F.lit("é"))).first()[0] == expected
    with pytest.raises(ValueError, match="key"):
        pseudonymize(documents([]), "")
