"""Parse text fields into typed values. Each parser returns null for malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine transaction fields, in the column order of the typed tables.
TRANSACTION_COLUMNS = (
    "user_id",
    "last_name",
    "first_initial",
    "memo",
    "amount",
    "vendor",
    "txn_date",
    "item_id",
    "category",
)

# Spark's casts alone are too lenient: they accept tabs, "5D", "NaN" and hexadecimal floats.
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_MONTH_DAY_YEAR_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"


def split_fields(line: Column) -> Column:
    """Split a line on every comma, with no quote handling. Empty fields are preserved."""
    return F.split(line, ",")


def parse_id(text: Column) -> Column:
    """Parse a signed 64-bit integer from ASCII digits, allowing leading and trailing spaces."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number with an optional exponent as a double. Non-finite values become null."""
    value = text.try_cast("double")
    return F.when(is_finite(value) & text.rlike(_DECIMAL_PATTERN), value)


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in M/d/yyyy format, ignoring anything after the first space."""
    date_text = F.substring_index(text, " ", 1)
    year = F.substring_index(date_text, "/", -1)
    month_and_day = F.substring_index(date_text, "/", 2)
    iso_date = F.concat_ws("-", year, F.replace(month_and_day, F.lit("/"), F.lit("-")))
    return F.when(date_text.rlike(_MONTH_DAY_YEAR_PATTERN), iso_date.try_cast("date"))


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null, leaving other values unchanged."""
    return F.nullif(text, F.lit(""))


def is_finite(value: Column) -> Column:
    """Check that a double is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")
