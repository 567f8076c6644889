"""All names, addresses and numbers in these tests are synthetic."""

import ipaddress
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerlab.llm import pii, queries
from offerlab.llm.pii import pseudonymize_pii
from offerlab.llm.pii_mentions import find_mentions
from offerlab.llm.pii_surrogates import (
    NAME_ENDINGS,
    match_mention_format,
    generate_surrogate,
    script_of,
)
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    random_text,
    read_table_rows,
)

IDENTIFIERS = {
    "Kim.O-4@Mail7.example.com": "email",
    "иван@почта.example": "email",
    "+1 (017) 555-0113": "phone",
    "+49 30 5550 1234": "phone",
    "٠١٧-٥٥٥-٠١٩٩": "phone",
    "192.0.2.45": "ip",
    "4111 1111 1111 1111": "card",
    "987-65-4320": "ssn",
    "DE89 3704 0044 0532 0130 00": "iban",
}
DEVICES = {
    "2001:db8::8a2e:370:7334": "ipv6",
    "2001:0DB8:0000:0000:0000:8A2E:0370:7334": "ipv6",
    "fd12::abc": "ipv6",
    "00:00:5e:00:53:af": "mac",
    "00-00-5E-00-53-AF": "mac",
    "ab:cd:ef:ab:cd:ef": "mac",
}
STREETS = {
    "12 Old Quill Street": r"\d\d \w{3} \w{5} Street",
    "14 Old Quill Street": r"\d\d \w{3} \w{5} Street",
    "7, rue de la Plume": r"\d, rue de la \w{5}",
    "Calle del Cálamo 305": r"Calle del \w{6} \d{3}",
    "Federkielstraße 9": r"\w{9}straße \d",
    "Oda-Voss-Allee 21": r"\w{3}-\w{4}-Allee \d\d",
}


def run_pii_replacement(spark, texts, secret="made-up key"):
    """Return a (pseudonymized text, surrogate values) pair for each input text."""
    result_rows = sorted(
        pseudonymize_pii(make_docs_df(spark, enumerate(texts)), secret).collect()
    )
    return [
        (row.text, [row.text[start:end] for start, end, _ in row.surrogates])
        for row in result_rows
    ]


def shape(text):
    return [
        (script_of(char), char.isupper()) if char.isalnum() else char for char in text
    ]


def extract_mentions(text):
    return [
        (text[start:end], entity.split(":")[0])
        for start, end, entity in find_mentions(text)
    ]


def test_detects_identifiers_within_punctuation_and_ignores_plain_numbers():
    assert extract_mentions("%%% (" + "), ".join(IDENTIFIERS) + ".") == list(
        IDENTIFIERS.items()
    )
    assert (
        extract_mentions(
            "Version 2.0 or 1.2.3.4.5 of 2024-01-15 costs 1234567, see 300.1.1.1 @ Public License"
        )
        == []
    )


def test_detects_all_mentions_of_a_person():
    text = "Quill came. Dr. Maria Elena Quill met Herr Prof. Tjark Voss-Berg and Ms. Oda. QUILL, a quill."
    assert extract_mentions(text) == [
        ("Quill", "family_name"),
        ("Maria", "female_name"),
        ("Elena", "female_name"),
        ("Quill", "family_name"),
        ("Tjark", "male_name"),
        ("Voss-Berg", "family_name"),
        ("Oda", "family_name"),
        ("QUILL", "family_name"),
    ]


FRAGMENTS = st.sampled_from(
    [
        *IDENTIFIERS,
        *DEVICES,
        *STREETS,
        "Dr. ",
        "Mrs ",
        "MARIA",
        "Иван",
        "@",
        ".org",
        " ",
        "-",
        ":",
        "İß",
        "Ǆ",
    ]
)


@settings(deadline=None, max_examples=300)
@given(st.lists(FRAGMENTS | st.text(max_size=4), max_size=12).map("".join))
def test_prefilters_miss_no_mentions_and_every_mention_has_a_surrogate(text):
    mentions = find_mentions(text)
    assert [
        tuple(mention.values())
        for mention in pii._find_mentions_batch(pa.array([text]))[0][0].as_py()
    ] == mentions
    for start, end, entity in mentions:
        assert match_mention_format(
            generate_surrogate(entity, b"made-up key", 0),
            entity.split(":")[0],
            text[start:end],
        )


def test_surrogates_preserve_format_script_and_checksum_validity(spark):
    ((text, surrogates),) = run_pii_replacement(
        spark, ["🙂 " + " é, ".join(IDENTIFIERS)]
    )
    assert text == "🙂 " + " é, ".join(surrogates) and not set(surrogates) & set(
        IDENTIFIERS
    )
    assert list(map(shape, surrogates)) == list(map(shape, IDENTIFIERS))
    assert (
        surrogates[0].endswith(".com")
        and surrogates[2].startswith("+1 (")
        and surrogates[3].startswith("+49 ")
    )
    card = surrogates[6].replace(" ", "")
    iban = surrogates[8].replace(" ", "")
    assert (
        sum(
            map(
                int,
                "".join(
                    str(int(digit) * (2 - index % 2))
                    for index, digit in enumerate(card)
                ),
            )
        )
        % 10
        == 0
    )
    assert int(f"{iban[4:]}1314{iban[2:4]}") % 97 == 1 and ipaddress.ip_address(
        surrogates[5]
    )


def test_detects_device_and_street_addresses_without_false_positives():
    assert extract_mentions("; ".join(DEVICES) + ".") == list(DEVICES.items())
    assert extract_mentions("at " + ", or ".join(STREETS) + ".") == [
        (street, "street") for street in STREETS
    ]
    assert (
        extract_mentions(
            "At 12:30:45 on 2024:01:15 see x[1::2], 00:11:22:33:44:55:66 or 2001:db8::1::2."
        )
        == []
    )
    assert (
        extract_mentions(
            "In 2008 Wall Street fell, and 3 Large Roads met in die Straße 5."
        )
        == []
    )


def test_device_surrogates_are_consistent_and_preserve_mention_format(spark):
    ((_, surrogates),) = run_pii_replacement(spark, [" ".join(DEVICES)])
    assert [re.sub(r"\w", "x", address) for address in surrogates] == [
        re.sub(r"\w", "x", address) for address in DEVICES
    ]
    assert (
        ipaddress.ip_address(surrogates[0]) == ipaddress.ip_address(surrogates[1])
        and surrogates[1].isupper()
    )
    assert (
        surrogates[2].startswith("fd12::")
        and surrogates[4] == surrogates[3].upper().replace(":", "-")
        and not set(surrogates) & set(DEVICES)
    )
    assert ipaddress.ip_address(
        match_mention_format(
            generate_surrogate(find_mentions("fe80::1")[0].entity, b"key", 5),
            "ipv6",
            "fe80::1",
        )
    )


def test_street_surrogates_preserve_street_type_and_map_names_consistently(spark):
    ((_, surrogates),) = run_pii_replacement(spark, ["; ".join(STREETS)])
    assert all(
        re.fullmatch(pattern, street)
        for street, pattern in zip(surrogates, STREETS.values(), strict=True)
    )
    assert (
        list(map(shape, surrogates)) == list(map(shape, STREETS))
        and surrogates[0] != surrogates[1]
        and surrogates[0][2:] == surrogates[1][2:]
    )
    assert not re.search("Quill|Plume|Cálamo|Federkiel|Voss", " ".join(surrogates))


def test_name_surrogates_preserve_gender_and_script(spark):
    name_kinds = {
        "Maria": "female_name",
        "John": "male_name",
        "Ольга": "female_name",
        "Иван": "male_name",
    }
    name_kinds |= {"Ελένη": "female_name", "Νίκος": "male_name"}
    (_, given_names), (_, couple_names), (_, armenian_names) = run_pii_replacement(
        spark, [", ".join(name_kinds), "Анна Зубова, Иван Зубов", "Dr. Արամ"]
    )
    for surrogate, (original, kind) in zip(
        given_names, name_kinds.items(), strict=True
    ):
        assert (
            set(map(script_of, surrogate)) == {script_of(original[0])}
            and surrogate.istitle()
        )
        assert surrogate.endswith(NAME_ENDINGS[script_of(original[0])][kind])
    assert (
        couple_names[1] == couple_names[3] + "а"
        and couple_names[3].endswith("ов")
        and set(map(script_of, armenian_names[0])) == {"ARMENIAN"}
    )


def test_surrogates_are_consistent_across_formats_and_documents(spark):
    texts = [
        "Mary Quill, a.b@example.org, +1 (017) 555-0113",
        "Mrs. QUILL, A.B@EXAMPLE.ORG, 017.555.0113",
    ]
    (_, (_, family_name, email, phone)), (_, second_doc_surrogates) = results = (
        run_pii_replacement(spark, texts)
    )
    assert second_doc_surrogates == [
        family_name.upper(),
        email.upper(),
        ".".join(re.findall(r"\d+", phone)[1:]),
    ]
    assert run_pii_replacement(spark, texts[:1]) == results[:1]


def test_different_secrets_produce_different_surrogates():
    entities = [
        mention.entity
        for mention in find_mentions(", ".join([*IDENTIFIERS, "Mary Quill"]))
    ]
    assert all(
        generate_surrogate(entity, b"one", 0) != generate_surrogate(entity, b"two", 0)
        for entity in entities
    )


def test_resolves_collisions_in_small_surrogate_spaces(spark):
    emails = [f"{digit}@example.org" for digit in range(10)]
    addresses = [
        f"{n // 729 + 1}.{n // 81 % 9 + 1}.{n // 9 % 9 + 1}.{n % 9 + 1}"
        for n in range(3000)
    ]
    addresses += [f"{n} Quill Lane" for n in range(1, 10)] + [
        f"fe80::{n:x}" for n in range(1, 16)
    ]
    surrogates = [
        surrogate for _, (surrogate,) in run_pii_replacement(spark, emails + addresses)
    ]
    assert len(set(surrogates)) == len(surrogates) and not set(surrogates) & set(
        emails + addresses
    )
    assert (
        match_mention_format(
            generate_surrogate("email:a@example.org", b"key", 5),
            "email",
            "a@example.org",
        ).index("@")
        == 6
    )


def test_raises_when_surrogate_attempts_are_exhausted(spark, monkeypatch):
    monkeypatch.setattr(pii, "MAX_ATTEMPTS", 1)
    with pytest.raises(RuntimeError, match="no free surrogate"):
        run_pii_replacement(
            spark, [" ".join(f"{digit}@example.org" for digit in range(10))]
        )


def test_preserves_texts_without_pii_and_scans_long_texts_fully(spark):
    long_text = random_text(1, 100_000) + " " + "7" * 50_000 + " " + "a." * 50_000
    *clean_results, (text, (address,)) = run_pii_replacement(
        spark, [*EDGE_CASE_TEXTS, f"{long_text} 192.0.2.45"]
    )
    assert (
        clean_results == [(text, []) for text in EDGE_CASE_TEXTS]
        and text == f"{long_text} {address}"
        and address != "192.0.2.45"
    )


def test_query_replaces_all_pii(spark, corpus):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+|\b\d{16}\b"
    )
    input_texts = dict(read_table_rows(corpus, "documents", "doc_id", "text"))
    output_texts = collect_by_doc_id(queries.surrogate_texts(spark, corpus), "text")
    originals, surrogates = (
        {value for text in texts.values() for value in pii_pattern.findall(text)}
        for texts in (input_texts, output_texts)
    )
    assert len(originals) == len(surrogates) > 50 and not originals & surrogates
    assert {
        doc_id: pii_pattern.sub("", text) for doc_id, text in input_texts.items()
    } == {doc_id: pii_pattern.sub("", text) for doc_id, text in output_texts.items()}
