"""Check that the subpackage's README example works and that the functions and queries it lists exist."""

import pkgutil
import re
from pathlib import Path

from offerlab.llm import queries
from tests.llm.helpers import make_docs_df
from tests.llm.test_toxicity import LABELS_SCHEMA, TRAINING_DOCUMENTS, TRAINING_LABELS

README = Path(queries.__file__).with_name("README.md").read_text()


def test_readme_example_encodes_clean_documents(spark):
    (example,), namespace = re.findall(r"```python\n(.*?)```", README, re.S), {
        "secret": "made-up key"
    }
    namespace |= {
        "docs": make_docs_df(spark, TRAINING_DOCUMENTS),
        "labels": make_docs_df(spark, TRAINING_LABELS, LABELS_SCHEMA),
    }
    namespace["benchmark"] = make_docs_df(
        spark, TRAINING_DOCUMENTS[1:2], "item_id bigint, text string"
    )
    exec(example, namespace)
    encoded_ids = sorted(
        row.doc_id for row in namespace["encoded"].collect() if row.piece_ids
    )
    assert encoded_ids == [doc_id for doc_id, toxic in TRAINING_LABELS[2:] if not toxic]


def test_every_listed_function_and_query_exists():
    table_entries = re.findall(r"^\| `([\w.]+)` \|.*\| `(\w+)` \|$", README, re.M)
    assert len(table_entries) == 10
    assert all(
        pkgutil.resolve_name(f"offerlab.llm.{name}") and getattr(queries, query)
        for name, query in table_entries
    )
