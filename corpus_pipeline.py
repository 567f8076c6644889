"""Convert raw documents to token ids: drop toxic, duplicate and contaminated documents, mask secrets, and tokenize.

Run with ``spark-submit corpus_pipeline.py CORPUS OUTPUT``, where the corpus directory contains the tables
``documents``, ``labels`` and ``benchmark``. Every stage except the last returns exactly its input columns,
regardless of column names or nulls. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlab.llm import pieces, secret_scan, simhash, toxicity
from offerlab.llm.decontamination import find_contamination
from offerlab.llm.frames import checkpoint_to_parquet
from offerlab.llm.tables import read_table
from offerlab.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels and drop toxic documents. Keep null or empty texts and non-toxic duplicates."""
    model = toxicity.train_toxicity(
        docs, read_table(spark, sf_dir, "labels").filter(~toxicity.is_held_out())
    )
    return (
        toxicity.score_toxicity(_wrap_rows(docs), model)
        .filter(F.col("toxicity") < toxicity.THRESHOLD)
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per SimHash cluster. Exact duplicates form a cluster, as do documents with no words."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Keep null or empty texts and uncontaminated duplicates."""
    flagged_df = find_contamination(
        _wrap_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~F.col("contaminated")).select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars`` for the affected rows. No rows are dropped, and null texts stay null."""
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        masked_length = F.when(
            F.size("secrets") > 0,
            F.length("text").cast(docs.schema["n_chars"].dataType),
        )
        row = row.withField("n_chars", masked_length.otherwise(F.col("row.n_chars")))
    return (
        secret_scan.mask_secrets(secret_scan.scan_secrets(_wrap_rows(docs)))
        .select(row.alias("row"))
        .select("row.*")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add sampled ``piece_ids`` and their count, ``n_pieces``. Ids are null for null text and empty for empty text."""
    encoded_df = pieces.encode_pieces(docs)
    return encoded_df.withColumn(
        "n_pieces", F.coalesce(F.array_size("piece_ids"), F.lit(0)).cast("bigint")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, checkpointing each result to Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest all columns in a ``row`` struct so operator outputs cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="the folder of the input tables")
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
