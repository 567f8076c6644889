"""All keys and passwords in these tests are synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from offerlab.llm import queries
from offerlab.llm.secret_scan import (
    CHARACTER_CLASSES,
    mask_secrets,
    max_window_entropy,
    scan_secrets,
)
from tests.helpers import assert_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    physical_plan,
    sha256,
    read_table_rows,
    write_corpus,
)

RANDOM_KEY = "q8Zr2LmXv7Tb4KpW9sYd1HgC"
HEX_KEY = "9f3a71c05be284d6a0c47e19"
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_expected_spans(text):
    spans = [
        (m.start(), 0, "assign", m.end())
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        (m.start(), 1, "access", m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        (m.start(), 2, "hex", m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 24
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]


def entropy(window):
    return -sum(
        count / len(window) * math.log2(count / len(window))
        for count in Counter(window).values()
    )


def test_rules_match_reference_regexes(spark, corpus, tmp_path):
    fragments = [
        "token",
        "PassWord",
        "apikey",
        "API_KEY",
        "ſecret",
        "=",
        " : ",
        "'",
        '"',
        " ",
        "\n",
        "🙂",
        "é",
        "abc",
    ]
    fragments += ["hunter22", "AKIA", "Z7Q2" * 4, HEX_KEY, HEX_KEY[:12], RANDOM_KEY]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token =abcdefg",
        *("".join(rng.choices(fragments, k=60)) for _ in range(300)),
    ]
    texts += [text for (text,) in read_table_rows(corpus, "documents", "text")]
    result_df = queries.secret_spans(
        spark, write_corpus(tmp_path, documents=make_docs_df(spark, enumerate(texts)))
    )
    result_rows = result_df.collect()
    assert len(result_rows) == len(texts) and all(
        sum(row[column_index] for row in result_rows) > 5 for column_index in (1, 2, 3)
    )
    for row in result_rows:
        expected = find_expected_spans(texts[row.doc_id] or "")
        counts = Counter(span.split(":")[0] for span in expected)
        assert row[1:5] == (
            counts["assign"],
            counts["access"],
            counts["hex"],
            sha256(",".join(expected)),
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("entropy")
        ] == expected
    assert not re.search("Python|Arrow|Pandas|Exchange", physical_plan(result_df))


@pytest.mark.parametrize(
    "symbols", CHARACTER_CLASSES, ids=lambda char_class: char_class.name
)
def test_incremental_max_window_entropy_matches_brute_force(spark, symbols):
    rng, width = random.Random(1), symbols.window
    texts = [
        "".join(rng.choices(symbols.symbols[:n], k=width + extra))
        for n in (1, 3, 64)
        for extra in (0, 1, 150)
    ]
    entropy_df = make_docs_df(spark, enumerate(texts)).select(
        "doc_id", max_window_entropy(F.col("text"), symbols)
    )
    expected = [
        max(
            entropy(text[start : start + width])
            for start in range(len(text) - width + 1)
        )
        for text in texts
    ]
    assert_rows(entropy_df, list(enumerate(expected)))


def test_entropy_scan_detects_unlabelled_keys_and_skips_allow_listed_strings(spark):
    keys = [
        RANDOM_KEY,
        HEX_KEY.upper(),
        "A" * 200 + RANDOM_KEY + "A" * 200,
        "J5XW4ZDF2MQK7TBY3RHN6CVE",
    ]
    non_secrets = [
        "3f2b8c1d-9e47-4a06-b5d2-7c0e91f8a634",
        "31415926535897932384626433",
        f"sha512-{RANDOM_KEY}",
    ]
    non_secrets += [
        "QuickBrownFoxJumpsOverLazyDog",
        "docs/why-jumping/fixed_quartz/2024",
        f"{RANDOM_KEY}EXAMPLE",
    ]
    texts = [f"é {value} ." for value in (*keys, *non_secrets, "ab12" * 10 + "X")]
    docs_df = make_docs_df(spark, enumerate(texts))

    def get_high_entropy_strings(scanned_df):
        doc_secrets = sorted(collect_by_doc_id(scanned_df, "secrets").items())
        return [
            texts[i][2:-2]
            for i, findings in doc_secrets
            if any(secret["kind"] == "entropy" for secret in findings)
        ]

    assert get_high_entropy_strings(scan_secrets(docs_df)) == keys
    assert (
        get_high_entropy_strings(scan_secrets(docs_df, allow_list=()))
        == keys + non_secrets
    )


def test_allow_list_does_not_suppress_rule_matches(spark):
    scanned_df = scan_secrets(
        make_docs_df(spark, [(1, f"token={HEX_KEY}")]), allow_list=["."]
    )
    assert [
        secret["kind"] for secret in collect_by_doc_id(scanned_df, "secrets")[1]
    ] == ["assign", "hex"]


def test_masks_each_secret_once_and_preserves_other_text(spark):
    texts = [
        f'\ufeff🙂 token = "{HEX_KEY}"\ufeff é {RANDOM_KEY}',
        f"{HEX_KEY}\ufeff {HEX_KEY}",
        *EDGE_CASE_TEXTS,
    ]
    expected = [
        '\ufeff🙂 token = "[SECRET]"\ufeff é [SECRET]',
        "[SECRET]\ufeff [SECRET]",
        *EDGE_CASE_TEXTS,
    ]
    assert collect_by_doc_id(
        mask_secrets(scan_secrets(make_docs_df(spark, enumerate(texts)))), "text"
    ) == dict(enumerate(expected))


def test_handles_long_texts_with_many_secrets_or_a_single_token(spark):
    texts = ["é passwd=hunter22 " * 30_000, "Word" * 100_000, RANDOM_KEY * 4000]
    masked_df = mask_secrets(scan_secrets(make_docs_df(spark, enumerate(texts))))
    assert collect_by_doc_id(masked_df, "text") == {
        0: "é passwd=[SECRET] " * 30_000,
        1: texts[1],
        2: "[SECRET]",
    }
