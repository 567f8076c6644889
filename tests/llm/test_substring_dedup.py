import math
import random
from collections import defaultdict

import pytest

from offerlab.llm import queries, substring_dedup, window_census
from offerlab.llm.substring_dedup import remove_repeated_passages
from tests.helpers import assert_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    random_text,
    sha256,
    space_words,
    read_table_rows,
    write_corpus,
)


def windows(text, length):
    words = space_words(text)
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def get_expected_retained_words(docs, length):
    ranked_docs = [
        (math.inf if doc_id is None else doc_id, text) for doc_id, text in docs
    ]
    min_rank_by_window = {}
    for rank, text in sorted(ranked_docs, key=lambda doc: -doc[0]):
        min_rank_by_window.update(dict.fromkeys(windows(text, length), rank))
    for rank, text in ranked_docs:
        starts = [
            start
            for start, window in enumerate(windows(text, length))
            if min_rank_by_window[window] < rank
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(length)
        }
        yield [
            word
            for position, word in enumerate(space_words(text))
            if position not in removed_positions
        ]


def find_longest_repeats(docs, length):
    longest_repeats = defaultdict(int)
    while any(windows(text, length) for _, text in docs):
        docs_by_window = defaultdict(set)
        for doc in docs:
            for window in windows(doc[1], length):
                docs_by_window[window].add(doc)
        longest_repeats.update(
            {
                doc: length
                for window_docs in docs_by_window.values()
                if len(window_docs) > 1
                for doc in window_docs
            }
        )
        length *= 2
    return longest_repeats


def test_query_matches_brute_force(spark, corpus, tmp_path):
    docs = read_table_rows(corpus, "documents", "doc_id", "text") + list(
        enumerate(EDGE_CASE_TEXTS, 5000)
    )
    docs += [
        (6000, random_text(1, 30)),
        (6001, "\t a \r\n b\x0b" + random_text(1, 30).replace(" ", " \n") + "  c  "),
    ]
    result_df = queries.deduplicated_passages(
        spark, write_corpus(tmp_path, documents=make_docs_df(spark, docs))
    )
    expected = [
        (
            doc_id,
            n_words := len(space_words(text)),
            n_words - len(retained_words),
            sha256(" ".join(retained_words)),
        )
        for (doc_id, text), retained_words in zip(
            docs, get_expected_retained_words(docs, 13)
        )
    ]
    assert_rows(result_df.drop("longest_repeat"), expected)


@pytest.mark.parametrize("length, relayed", [(1, False), (8, False), (8, True)])
def test_all_window_lengths_match_brute_force_across_many_blocks(
    spark, monkeypatch, length, relayed
):
    if relayed:
        monkeypatch.setattr(window_census, "MAX_RECEIVERS", 1)
    monkeypatch.setattr(substring_dedup, "MAX_BLOCK_BYTES", 300)
    monkeypatch.setattr(substring_dedup, "MAX_BUCKET_BYTES", 700)
    rng = random.Random(length)
    texts = [
        " ".join(rng.choices(["a", "A", "é"], k=rng.randint(0, 40))) for _ in range(70)
    ] + EDGE_CASE_TEXTS
    docs = [
        (rng.choice([None, -(2**63), *range(-5, 40)]), rng.choice(texts))
        for _ in range(110)
    ]
    docs += docs[:9]
    longest_repeats = find_longest_repeats(docs, length)
    result_rows = remove_repeated_passages(make_docs_df(spark, docs), length).collect()
    assert sorted(
        (
            (*row[:2], space_words(row.kept_text), row.longest_repeat)
            for row in result_rows
        ),
        key=repr,
    ) == sorted(
        (
            (*doc, retained_words, longest_repeats[doc])
            for doc, retained_words in zip(
                docs, get_expected_retained_words(docs, length)
            )
        ),
        key=repr,
    )


def test_preserves_whitespace_and_scans_long_texts_fully(spark):
    passage = random_text(1, 60)
    long_text = random_text(2, 200_000)
    docs = [
        (1, f"{long_text} {passage}"),
        (2, f"Head\n\n{passage}\nMiddle,\t{passage}"),
        (3, None),
        (4, passage),
    ]
    rows_by_id = {
        row.doc_id: row
        for row in remove_repeated_passages(
            make_docs_df(spark, docs), max_length=13
        ).collect()
    }
    assert [rows_by_id[doc_id].kept_text for doc_id in (1, 2, 3, 4)] == [
        docs[0][1],
        "Head\n\nMiddle,\t",
        None,
        "",
    ]
    assert (
        rows_by_id[2].removed == [(1, 61), (62, 122)]
        and rows_by_id[1].longest_repeat == 13
    )
