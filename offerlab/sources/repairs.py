"""Repairs for malformed transaction lines that have an unambiguous fix.

A repair rewrites the raw line, which must then pass normal validation. Values are never guessed: lines
with a missing id, a two-digit year, an invalid date or more than one error stay malformed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlab.functions.fields import split_fields
from offerlab.sources.layouts import (
    COMPACT,
    WIDE,
    Layout,
    parse_and_validate,
    select_valid_rows,
)

# Matches the first quoted field with a comma before a space ("SHOP, LTD") or a thousands separator ("1,250.00").
_QUOTED_COMMA = r'(?s)\A(.*?),"([^",]*),( [^",]*|[0-9]{3}\.[0-9]+)"(,|\z)'
# Lines never contain a line feed, so it is a safe placeholder for the quoted comma during splitting.
_COMMA_PLACEHOLDER = "\n"
_TYPED_FIELDS = ("user_id", "item_id", "amount", "txn_date")
_DOLLAR_SIGN = r"\A *(-?)\$"
_ISO_DATE = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})([T ]|\z)"
# An id that was written as a double is still exact up to 15 digits.
_DECIMAL_ID = r"\A([0-9]{1,15})\.0+\z"


def _replace_in_fields(
    fields: Column, positions: list[int], pattern: str, replacement: str
) -> Column:
    def rewrite_field(field: Column, position: Column) -> Column:
        return F.when(
            position.isin(positions), F.regexp_replace(field, pattern, replacement)
        ).otherwise(field)

    return F.array_join(F.transform(fields, rewrite_field), ",")


def _convert_layout(fields: Column, source: Layout, target: Layout) -> Column:
    target_fields = {
        target.positions[name]: F.get(fields, position)
        for name, position in source.positions.items()
    }
    line = F.concat_ws(
        ",",
        *(
            target_fields.get(position, F.lit(""))
            for position in range(target.min_fields)
        ),
    )
    return F.when(F.size(fields) == source.min_fields, line)


def _repair_candidates(line: Column, layout: Layout) -> dict[str, Column]:
    """Map each repair name to its rewritten line, in priority order."""
    fields = split_fields(line)
    positions = layout.positions
    unquoted = split_fields(
        F.regexp_replace(line, _QUOTED_COMMA, f"$1,$2{_COMMA_PLACEHOLDER}$3$4")
    )
    return {
        "semicolons": F.when(F.size(fields) == 1, F.translate(line, ";", ",")),
        "other_layout": _convert_layout(
            fields, COMPACT if layout == WIDE else WIDE, layout
        ),
        "quoted_comma": _replace_in_fields(
            unquoted, [positions[c] for c in _TYPED_FIELDS], _COMMA_PLACEHOLDER, ""
        ),
        "dollar_sign": _replace_in_fields(
            fields, [positions["amount"]], _DOLLAR_SIGN, "$1"
        ),
        "iso_date": _replace_in_fields(
            fields, [positions["txn_date"]], _ISO_DATE, "$2/$3/$1 "
        ),
        "decimal_id": _replace_in_fields(
            fields, [positions["user_id"], positions["item_id"]], _DECIMAL_ID, "$1"
        ),
    }


def repair_lines(quarantine: DataFrame, layout: Layout) -> DataFrame:
    """Return typed rows for a layout's repairable quarantined lines, each with the name of its ``repair``."""
    line_key = ["file_id", "line_no"]
    string_columns = [name for name in layout.columns if name not in _TYPED_FIELDS]
    candidate_structs = [
        F.struct(
            F.lit(priority).alias("attempt"),
            F.lit(name).alias("repair"),
            line.alias("raw_line"),
        )
        for priority, (name, line) in enumerate(
            _repair_candidates(F.col("raw_line"), layout).items()
        )
    ]
    candidates = quarantine.filter(F.col("feed") == layout.name).select(
        *line_key, F.inline(F.array(*candidate_structs))
    )
    return (
        select_valid_rows(parse_and_validate(candidates, layout))
        .groupBy("feed", *line_key)
        .agg(F.min_by(F.struct("repair", *layout.columns), "attempt").alias("row"))
        .select("feed", *line_key, "row.*")
        .withColumns(
            {
                name: F.translate(name, _COMMA_PLACEHOLDER, ",")
                for name in string_columns
            }
        )
    )
