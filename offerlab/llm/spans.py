"""Column expressions over arrays of spans. Span offsets are zero-based and end-exclusive."""

from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def running_sum(numbers: Column) -> Column:
    """Compute inclusive prefix sums in log n passes. Appending to an array in a fold would take quadratic time."""

    def add_shifted(sums: Column, power: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - offset), F.lit(0))
        )

    def scan(values: Column) -> Column:
        max_power = F.log2(F.size(values) + 1).cast("int")
        return F.aggregate(F.sequence(F.lit(0), max_power), values, add_shifted)

    return let(numbers, scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return ``start, end, value`` for the leftmost non-overlapping regex matches, with offsets in code points."""

    def build_span(value: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.when(
            F.size(matches) > 0, F.slice(F.split(text, pattern), 1, F.size(matches))
        ).otherwise(matches)
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        return F.zip_with(matches, running_sum(segment_lengths), build_span)

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans into a sorted array of ``start, end`` structs."""

    def merge(starts: Column, ends: Column) -> Column:
        # With starts and ends sorted independently, a start after the previous end begins a new merged span.
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return let(
        F.sort_array(starts),
        lambda sorted_starts: let(
            F.sort_array(ends), lambda sorted_ends: merge(sorted_starts, sorted_ends)
        ),
    )


def mask_spans(text: Column, merged_spans: Column, mask: str) -> Column:
    """Replace each span of ``text`` with ``mask``. Spans must be sorted and disjoint, with offsets in code points."""

    def extract_gaps(utf32_bytes: Column, spans: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            # The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
            with_bom = F.concat(
                F.lit(BOM_UTF32_BE),
                F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start)),
            )
            return F.decode(with_bom, "UTF-32")

        return F.zip_with(
            F.array_prepend(spans["end"], 0),
            F.array_append(spans["start"], F.length(text)),
            decode_slice,
        )

    # UTF-32 allows constant-time access by code point, whereas every UTF-8 substring scans from the start.
    return F.array_join(
        let(
            F.encode(text, "UTF-32"),
            lambda utf32_bytes: let(
                merged_spans, lambda spans: extract_gaps(utf32_bytes, spans)
            ),
        ),
        mask,
    )
