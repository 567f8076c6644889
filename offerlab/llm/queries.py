"""Predefined corpus queries. Each takes a SparkSession and a table directory and applies one operator to a table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlab.llm import pieces, secret_scan, sharding, simhash, top_k, toxicity
from offerlab.llm.decontamination import find_contamination
from offerlab.llm.frames import checkpoint_to_parquet
from offerlab.llm.pii import pseudonymize_pii
from offerlab.llm.substring_dedup import remove_repeated_passages
from offerlab.llm.tables import read_table
from offerlab.llm.token_counts import count_tokens

SECRET_SETTING = "spark.offerlab.surrogateSecret"


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a subword segmentation of each document and check whether it decodes to the original text."""
    decoded_df = pieces.encode_pieces(
        read_table(spark, folder, "documents"), and_decode=True
    )
    return decoded_df.select(
        "doc_id",
        "piece_ids",
        F.coalesce(F.array_size("piece_ids"), F.lit(0))
        .cast("bigint")
        .alias("n_pieces"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.col("decoded").eqNullSafe(F.col("text")).alias("lossless"),
    )


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 13 or more words that occur in an earlier document, and hash the remaining words."""
    deduplicated_df = remove_repeated_passages(read_table(spark, folder, "documents"))
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"\s\s++|[\x09-\x0D]", " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest, "longest_repeat"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's secrets per rule, and list the spans of both rule-based and entropy-based findings."""

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return F.array_join(F.array_distinct(spans), ",")

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda secret: secret["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    rule_matches = F.filter(
        "secrets", lambda secret: secret["kind"] != secret_scan.ENTROPY_KIND
    )
    return secret_scan.scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(count_secrets(rule.kind) for rule in secret_scan.RULES),
        F.sha2(format_spans(rule_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    groups_df = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def shard_placement(
    spark: SparkSession, folder: str, n_shards: int = 40, record_overhead: int = 16
) -> DataFrame:
    """Assign each document a shard and a slot, and report which shard it would map to after adding one more."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    records_df = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + record_overhead).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    sharded_df = checkpoint_to_parquet(
        sharding.assign_shards(records_df, sharding.build_uniform_tree(n_shards)),
        "placed",
    )
    scaled_out_shard = sharding.place(
        F.col("doc_id").cast("bigint"), sharding.build_uniform_tree(n_shards + 1)
    )["shard"]
    return sharding.with_slots(sharded_df, records_df.columns).select(
        *records_df.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        scaled_out_shard.alias("grown_shard"),
        "region",
        "rack",
    )


def nearest_vectors(
    spark: SparkSession, folder: str, k: int = 5, every: int = 50
) -> DataFrame:
    """For each embedding whose id is a multiple of ``every``, find the top ``k`` other embeddings by inner product."""
    vectors_df = top_k.quantise(read_table(spark, folder, "embeddings"))
    return top_k.top_k_search(
        vectors_df, vectors_df.filter(F.col("vec_id") % every == 0), k
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a toxicity model on 80% of the labels, score every document, and locate its toxic sentences."""
    docs_df, labels_df = (
        read_table(spark, folder, name) for name in ("documents", "labels")
    )
    model = toxicity.train_toxicity(docs_df, labels_df.filter(~toxicity.is_held_out()))
    spans = F.transform(
        "offending",
        lambda sentence: F.concat_ws(":", sentence["start"], sentence["end"]),
    )
    return toxicity.score_toxicity(docs_df, model).select(
        "doc_id",
        toxicity.is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        F.array_join(spans, ",").alias("offending_spans"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    contamination_df = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_counts(
    spark: SparkSession,
    folder: str,
    tokenizer_file: str = "byte_bpe_50k.json",
    limit: int = 512,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed a context length of ``limit`` tokens."""
    counts_df = count_tokens(read_table(spark, folder, "documents"), tokenizer_file)
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymize each document by replacing its PII with surrogates.

    The secret key is read from ``spark.offerlab.surrogateSecret``. The default key is public and lets anyone
    verify a guessed original value, so set your own before sharing the output.
    """
    secret = spark.conf.get(SECRET_SETTING, "public trial key")
    pseudonymized_df = pseudonymize_pii(
        read_table(spark, folder, "documents").select("doc_id", "text"), secret
    )
    spans = F.transform(
        "surrogates",
        lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
    )
    n_replaced = F.size("surrogates").cast("bigint").alias("n_replaced")
    return pseudonymized_df.select(
        "doc_id", "text", n_replaced, F.array_join(spans, ",").alias("spans")
    )
