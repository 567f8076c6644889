"""Record layouts, parsing and validation for the headerless comma-separated feeds."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlab.functions.fields import (
    TRANSACTION_COLUMNS,
    empty_as_null,
    parse_date,
    parse_decimal,
    parse_id,
    split_fields,
)


@dataclass(frozen=True)
class Layout:
    """A feed's zero-based column positions and minimum number of fields per line."""

    name: str
    positions: dict[str, int]
    min_fields: int

    @property
    def columns(self) -> list[str]:
        return list(self.positions)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {_TYPES.get(name, 'string')}" for name in self.positions
        )


WIDE = Layout(
    "wide", dict(zip(TRANSACTION_COLUMNS, (0, 4, 5, 6, 7, 8, 9, 12, 11))), min_fields=13
)
COMPACT = Layout("compact", dict(zip(TRANSACTION_COLUMNS, range(9))), min_fields=9)
RATING = Layout("rating", {"user_id": 0, "item_id": 1, "rating": 2}, min_fields=3)
CATALOG = Layout("catalog", {"item_id": 0, "description": 1}, min_fields=1)

LAYOUTS = {layout.name: layout for layout in (WIDE, COMPACT, RATING, CATALOG)}

_TYPES = {
    "user_id": "bigint",
    "item_id": "bigint",
    "amount": "double",
    "rating": "double",
    "txn_date": "date",
}

# Columns without a parser are kept as raw strings.
_PARSERS: dict[str, Callable[[Column], Column]] = {
    "user_id": parse_id,
    "item_id": parse_id,
    "amount": parse_decimal,
    "rating": parse_decimal,
    "txn_date": parse_date,
    "description": empty_as_null,
}

# Error reasons for the columns that must parse, in order of precedence.
_ERROR_REASONS = {
    "user_id": "bad_user_id",
    "item_id": "bad_item_id",
    "amount": "bad_amount",
    "rating": "bad_rating",
    "txn_date": "bad_date",
}


def parse_and_validate(
    lines: DataFrame, layout: Layout, columns: Sequence[str] | None = None
) -> DataFrame:
    """Parse and validate every ``raw_line`` in a batch or streaming DataFrame.

    Adds ``feed``, the typed ``columns`` present in the layout (all by default) and ``reason``, the first error
    in a malformed line. Unselected fields are validated too. Only malformed lines keep their ``raw_line``.
    """
    selected_columns = [
        name for name in layout.columns if columns is None or name in columns
    ]
    passthrough_columns = [name for name in lines.columns if name != "raw_line"]
    fields = F.col("fields")
    typed_columns = [
        _PARSERS.get(name, lambda text: text)(F.get(fields, position)).alias(name)
        for name, position in layout.positions.items()
        if name in selected_columns or name in _ERROR_REASONS
    ]
    # Exploding a single-element array blocks predicate pushdown, which would duplicate the parsing
    # expressions. This way each line is split once and each field is parsed once.
    parsed_lines = lines.select(
        "*", F.explode(F.array(split_fields(F.col("raw_line")))).alias("fields")
    ).select(
        *lines.columns,
        F.inline(F.array(F.struct(F.size(fields).alias("n_fields"), *typed_columns))),
    )
    error_cases = [
        "WHEN raw_line IS NULL OR trim(raw_line) = '' THEN 'blank'",
        f"WHEN n_fields < {layout.min_fields} THEN 'too_few_fields'",
        *(
            f"WHEN {name} IS NULL THEN '{error}'"
            for name, error in _ERROR_REASONS.items()
            if name in layout.positions
        ),
    ]
    return parsed_lines.selectExpr(
        "*", f"CASE {' '.join(error_cases)} END AS reason"
    ).select(
        F.lit(layout.name).alias("feed"),
        *passthrough_columns,
        *selected_columns,
        "reason",
        F.expr("IF(reason IS NULL, NULL, raw_line) AS raw_line"),
    )


def select_valid_rows(parsed_lines: DataFrame) -> DataFrame:
    """Return the typed rows that passed validation."""
    return parsed_lines.filter("reason IS NULL").drop("reason", "raw_line")


def select_malformed_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with the location and reason to report to the sender."""
    return parsed_lines.filter("reason IS NOT NULL").select(
        "feed", "file_name", "file_id", "line_no", "reason", "raw_line"
    )
