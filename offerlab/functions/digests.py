"""Compact hash digests for tracking or comparing large numbers of transactions, or entire tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlab.functions.fields import TRANSACTION_COLUMNS

# With 128 bits, the collision probability across a trillion transactions is below 1e-14.
_SHORT_DIGEST_HEX_DIGITS = 32


def transaction_digest() -> Column:
    """Return the SHA-256 of the nine transaction fields. Null equals null, NaN equals NaN, and text compares exactly."""
    # Adding zero normalizes -0.0 to 0.0; the two are equal but serialize differently.
    payload = F.struct(*TRANSACTION_COLUMNS).withField("amount", F.col("amount") + 0.0)
    return F.unhex(F.sha2(F.to_json(payload), 256))


def replace_fields_with_digest(
    transactions: DataFrame, keep: tuple[str, ...]
) -> DataFrame:
    """Replace the transaction fields not in ``keep`` with a ``digest`` column: the first 128 bits of their SHA-256.

    This allows deduplication without shuffling the text fields. Null equals null, NaN equals NaN, and text compares
    byte for byte. All other columns are unchanged.
    """
    hash_columns = [
        name
        for name in transactions.columns
        if name in TRANSACTION_COLUMNS and name not in keep
    ]
    # Adding zero normalizes -0.0 to 0.0, and epoch days are cheaper to cast to string than dates.
    normalized = {"amount": F.col("amount") + 0.0, "txn_date": F.unix_date("txn_date")}
    string_columns = [
        normalized.get(name, F.col(name)).cast("string") for name in hash_columns
    ]
    # Length prefixes mark field boundaries and distinguish null from empty. JSON would conflate invalid UTF-8 bytes.
    lengths = [
        F.coalesce(F.octet_length(column), F.lit(-1)) for column in string_columns
    ]
    digest = F.sha2(F.concat_ws("|", *lengths, *string_columns), 256).substr(
        1, _SHORT_DIGEST_HEX_DIGITS
    )
    return transactions.select("*", F.unhex(digest).alias("digest")).drop(*hash_columns)


def table_digest(df: DataFrame) -> str:
    """Return an order-independent checksum made of the row count and the sum of the row hashes."""
    hashes = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(19,0)")
    return "{}:{}".format(*df.agg(F.count("*"), F.sum(hashes)).first())
