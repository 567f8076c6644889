"""Helpers for building small test corpora. All text is synthetic."""

import hashlib
import random
import re

import pyarrow.parquet as pq

from offerlab.runtime import create_local_df
from tests.helpers import to_tuples

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "word",
    "  two  Words ",
    "nul\x00byte and\u00a0no-break\u2003spaces \x1c \x85",
    "\ufeffÉcole ÜBER İstanbul ß 漢字 🙂👩\u200d🔬 e\u0301",
    "the ▁ sign, <s>, <0x41> and <|endoftext|> are plain text",
]


def make_docs_df(spark, docs, schema="doc_id bigint, text string"):
    return create_local_df(spark, docs, schema).repartition(3)


def random_text(seed, n_words):
    """Generate random words, varied enough to avoid accidentally repeated n-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghiklmnoprstuñé", k=rng.randint(2, 7)))
        for _ in range(n_words)
    )


def space_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def read_table_rows(folder, table, *columns):
    return to_tuples(pq.read_table(f"{folder}/{table}.parquet", columns=list(columns)))


def write_corpus(folder, **tables):
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def collect_by_doc_id(df, column):
    return {
        row["doc_id"]: row[column]
        for row in df.select("doc_id", column).toArrow().to_pylist()
    }


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
