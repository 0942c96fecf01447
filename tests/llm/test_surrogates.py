"""Tests that PII surrogates preserve entity type, format and coreference. All personal data here is synthetic."""

import ipaddress
import re
from itertools import product

from daybook.llm import queries
from daybook.llm.entities import luhn_remainder
from daybook.llm.names import GENDERS, SCRIPTS, detect_script
from daybook.llm.surrogates import find_mentions, replace_personal_data
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    create_empty_documents,
    create_edge_case_documents,
)
from tests.support.frames import read_rows, collect_rows

TEST_KEY = b"made up for the test"

PII_SAMPLES = {
    "Some.One7@mail.example.org": "email",
    "иван@пример.рф": "email",
    "+1 (017) 555-0113": "phone",
    "017.555.0114": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.44": "ip_address",
    "4111 1111 1111 1111": "card",
    "1234567812345678": "card",
    "000-12-3456": "social_security",
    "DE02 1203 0000 0000 2020 51": "iban",
    "AKIA" + "MADEUP01" * 2: "access_key",
    "221 Old Quill Street": "street_address",
    "12, rue de la Plume": "street_address",
    "Calle del Invento, 7": "street_address",
    "Federkielstraße 41": "street_address",
    "Claire Dupont": "given_name surname",
}


def pseudonymize_texts(spark, texts, key=TEST_KEY, partitions=3):
    rows_by_id = collect_by_doc_id(
        replace_personal_data(documents(spark, texts, partitions), key)
    )
    return [rows_by_id[doc_id]["text"] for doc_id in range(len(texts))]


def get_char_classes(text):
    return [
        (
            "9"
            if c.isdigit()
            else (c.isupper(), detect_script(c).vowels) if c.isalpha() else c
        )
        for c in text
    ]


def test_classifies_entity_types_and_ignores_non_pii(spark):
    non_pii_text = "In 2024, version 1.2.3.4.5 cost 1,299.00 on 2024-03-28; pi is 3.1415926535897932. Anna came. New York @ 5."
    mentions = collect_rows(
        find_mentions(
            documents(spark, [*(f"see {text}." for text in PII_SAMPLES), non_pii_text])
        ).orderBy("start")
    )
    kinds = [
        " ".join(row["kind"] for row in mentions if row["doc_id"] == doc_id)
        for doc_id in range(len(PII_SAMPLES) + 1)
    ]
    assert kinds == [*PII_SAMPLES.values(), ""]


def test_preserves_formats_and_checksum_validity(spark):
    surrogates = dict(
        zip(
            list(PII_SAMPLES)[:-1],
            pseudonymize_texts(spark, list(PII_SAMPLES)[:-1]),
            strict=True,
        )
    )
    assert all(
        original != text and get_char_classes(original) == get_char_classes(text)
        for original, text in surrogates.items()
    ), surrogates
    assert surrogates["Some.One7@mail.example.org"].endswith(".org") and surrogates[
        "+44 20 7946 0958"
    ].startswith("+44 ")
    assert ipaddress.ip_address(surrogates["192.0.2.44"])
    assert (
        luhn_remainder(surrogates["4111 1111 1111 1111"].replace(" ", ""))
        == 0
        != luhn_remainder(surrogates["1234567812345678"])
    )
    iban = surrogates["DE02 1203 0000 0000 2020 51"].replace(" ", "")
    assert int(f"{iban[4:]}1314{iban[2:4]}") % 97 == 1


def test_preserves_street_address_format(spark):
    expected_patterns = {
        "221 Old Quill Street": r"[1-9]\d\d \w{3} (?!Quill)\w{5} Street",
        "12, rue de la Plume": r"[1-9]\d, rue de la (?!Plume)\w{5}",
        "12 Rue de la Plume": r"[1-9]\d Rue de la (?!Plume)\w{5}",
        "Federkielstraße 41": r"(?!Federkiel)\w{9}straße [1-9]\d",
        "In 1929 the Street fell; 3 lanes of Quill Road shut": r"In 1929 the Street fell; 3 lanes of Quill Road shut",
        "Umweg 192.0.2.44": r"Umweg \d+\.[1-9]\.\d\.\d+",
    }
    actual = pseudonymize_texts(spark, expected_patterns)
    assert all(map(re.fullmatch, expected_patterns.values(), actual)), actual
    assert actual[1].replace(", rue", " Rue") == actual[2]


def test_network_address_surrogates_are_consistent_across_notations(spark):
    mac_texts = ["ab:cd:ef:ab:cd:ef", "AB-CD-EF-AB-CD-EF", "00:00:5E:00:53:01"]
    ipv6_texts = [
        "2001:db8::7",
        "2001:0DB8:0:0:0:0:0:7",
        *(f"fe80::{host:x}" for host in range(1, 16)),
    ]
    non_pii_text = "face::add at 12:30:45, 2024:1:2, 2001:1:2:3:4:5:6::7:8 and 00:11:22:33:44:55:66:77"
    colon_mac, dash_mac, upper_mac, *ipv6_surrogates, unchanged = pseudonymize_texts(
        spark, [*mac_texts, *ipv6_texts, non_pii_text]
    )
    assert (
        colon_mac != mac_texts[0]
        and dash_mac == colon_mac.upper().replace(":", "-")
        and unchanged == non_pii_text
    )
    assert upper_mac != mac_texts[2] and re.fullmatch(
        r"[0-9A-F]{2}(:[0-9A-F]{2}){5}", upper_mac
    )
    original_ips, surrogate_ips = (
        [*map(ipaddress.IPv6Address, texts)] for texts in (ipv6_texts, ipv6_surrogates)
    )
    assert (
        surrogate_ips[0] == surrogate_ips[1]
        and len(set(surrogate_ips)) == len(set(original_ips))
        and not set(surrogate_ips) & set(original_ips)
    )


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = ["Mary Quill met John Quill and Mary left", "Dr. Quill waved"]
    texts += ["Иван Тестов и Ольга Тестова", "Νίκος Δοκιμάκης"]
    english, title, russian, greek = (
        text.split() for text in pseudonymize_texts(spark, texts)
    )
    assert not {*english, *russian, *greek} & {
        "Mary",
        "John",
        "Quill",
        "Иван",
        "Ольга",
        "Тестов",
        "Νίκος",
        "Δοκιμάκης",
    }
    assert (
        english[0] == english[6]
        and english[1] == english[4] == title[1]
        and title[::2] == ["Dr.", "waved"]
    )
    assert (GENDERS[english[0].lower()], GENDERS[english[3].lower()]) == (
        "female",
        "male",
    )
    assert russian[0].lower() in SCRIPTS["CYRILLIC"].given_names["male"]
    assert russian[3].lower() in SCRIPTS["CYRILLIC"].given_names["female"]
    assert russian[4] == russian[1] + "а" and re.fullmatch("[А-Я][а-я]+ов", russian[1])
    assert greek[0].lower() in SCRIPTS["GREEK"].given_names["male"] and re.fullmatch(
        "[Α-Ω][α-ω]+ης", greek[1]
    )


def test_surrogates_are_deterministic_per_entity_and_key(spark):
    texts = ["+1 (017) 555-0113 a@example.org", "017-555-0113 A@EXAMPLE.ORG"] * 20
    actual = pseudonymize_texts(spark, texts)
    assert (
        len(set(actual)) == 2
        and re.sub(r"\W", "", actual[0]) == "1" + re.sub(r"\W", "", actual[1]).lower()
    )
    assert (
        actual
        == pseudonymize_texts(spark, texts, partitions=1)
        != pseudonymize_texts(spark, texts, key=b"another")
    )


def test_surrogates_are_unique_and_disjoint_from_originals_in_dense_domains(spark):
    addresses = [".".join(octets) for octets in product("1234567", *["123456789"] * 3)]
    full_names = [f"{name.capitalize()} Quill" for name in GENDERS]
    surrogates = pseudonymize_texts(spark, addresses + full_names)
    assert len(set(surrogates)) == len(surrogates) and not set(surrogates) & {
        *addresses,
        *full_names,
    }
    assert all(map(ipaddress.ip_address, surrogates[: len(addresses)]))
    for name, surrogate in zip(GENDERS, surrogates[len(addresses) :], strict=True):
        assert surrogate.split()[0].endswith(
            tuple(detect_script(name).endings[GENDERS[name]])
        )


def test_sample_pii_is_replaced_and_other_text_is_unchanged(spark, sample_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|\b\d{16}\b|(?<=\")\w{40}"
    )
    actual = collect_by_doc_id(queries.documents_with_surrogates(spark, sample_dir))
    for doc in read_rows(sample_dir, "documents"):
        row, pii_values = actual[doc["doc_id"]], pii_pattern.findall(doc["text"])
        assert pii_pattern.sub("", row["text"]) == pii_pattern.sub("", doc["text"])
        assert row["n_replaced"] == len(pii_values) and not any(
            value in row["text"] for value in pii_values
        )


def test_edge_case_rows_and_empty_table(spark):
    docs_df = create_edge_case_documents(spark).replace(
        "last", "😀 Ms Quill, last", "text"
    )
    result_df = replace_personal_data(docs_df, TEST_KEY, report="replaced")
    actual = collect_by_doc_id(result_df)
    changed_row = actual.pop(2**63 - 1)
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == dict(
        list(EDGE_CASE_TEXTS.items())[:-1]
    )
    assert re.fullmatch(
        r"😀 Ms (?!Quill)\w+, last", changed_row["text"]
    ) and changed_row["n_chars"] == len(changed_row["text"])
    assert (
        changed_row["replaced"] == [{"kind": "surname", "start": 5, "end": 10}]
        and actual[1]["replaced"] == []
    )
    assert changed_row["old"] == changed_row["edits"] == changed_row["a.b c"] == "extra"
    assert set(result_df.columns) == set(docs_df.columns)
    assert replace_personal_data(create_empty_documents(spark), TEST_KEY).isEmpty()
