import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from offerlab.llm.words import ALPHANUMERIC, NON_SPACE, Words
from tests.llm.helpers import space_words

TEXTS = st.lists(
    st.none() | st.text() | st.text("aA\x00é \n,", max_size=60), min_size=1
)


@settings(deadline=None)
@given(TEXTS)
def test_tokenization_matches_reference_regexes(texts):
    array = pa.array(["skipped", *texts], pa.string())[1:]
    alphanumeric = [
        re.findall(r"[0-9A-Za-z\x80-\U0010FFFF]+", text or "") for text in texts
    ]
    for word_bytes, expected in (
        (NON_SPACE, list(map(space_words, texts))),
        (ALPHANUMERIC, alphanumeric),
    ):
        words = Words(array, word_bytes)
        assert words.strings().to_pylist() == [
            word.encode() for doc_words in expected for word in doc_words
        ]
        assert words.counts.tolist() == list(map(len, expected))


@settings(deadline=None)
@given(TEXTS)
def test_hashes_match_if_and_only_if_words_are_equal(texts):
    words = Words(
        pa.array(
            texts * 2 + ["a a\x00 abcdefgh12345678 12345678abcdefgh"], pa.string()
        ),
        NON_SPACE,
    )
    strings = words.strings().to_pylist()
    hashes = words.hashes().tolist()
    assert (
        len(set(strings))
        == len(set(hashes))
        == len(set(zip(strings, hashes, strict=True)))
    )
