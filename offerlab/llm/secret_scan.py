"""Detect and mask credentials using only built-in Spark functions, without a shuffle."""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlab.llm.spans import let, mask_spans, find_match_spans, merge_spans


@dataclass(frozen=True)
class SecretRule:
    """A regex rule for a known secret format.

    Capture group ``group`` holds the secret. It must end the match and have at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An ASCII alphabet for entropy-based detection.

    A run of ``symbols`` is flagged if any ``window`` consecutive symbols have at least ``min_bits`` of entropy
    per symbol.
    """

    name: str
    symbols: str
    window: int
    min_bits: float
    ignore_case: bool = False

    @property
    def pattern(self) -> str:
        return f"{'(?i)' if self.ignore_case else ''}[{re.escape(self.symbols)}]{{{self.window},}}"


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# Random 20-symbol strings in these classes have about 3.35, 3.8 and 4.05 bits of entropy per symbol, respectively.
CHARACTER_CLASSES = (
    CharacterClass(
        "hex", string.digits + "abcdef", window=20, min_bits=3.0, ignore_case=True
    ),
    CharacterClass(
        "base32", string.ascii_uppercase + "234567", window=20, min_bits=3.6
    ),
    CharacterClass(
        "base64", string.ascii_letters + string.digits + "+/_-", window=20, min_bits=3.9
    ),
)

# Known high-entropy false positives. A pattern may match anywhere in the candidate.
ALLOW_LIST = (
    r"^[0-9+/_-]++$",  # numbers and dates
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z][a-z](?=[A-Z][a-z]{2})|[0-9]{0,4}[/_-])++[0-9]{0,4}$",  # words, identifiers, paths
    r"^[A-Z_-]++$",  # uppercase words
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(?:1|256|384|512)-",  # package integrity hashes
    r"(?i)example|placeholder|abcdefgh|01234567",  # documentation placeholders
)

ENTROPY_KIND = "entropy"
MASK = "[SECRET]"


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add a ``secrets`` column containing matches of ``rules`` and high-entropy runs of each character class.

    Each finding has a ``kind`` and ``start``, ``end`` and ``value_start`` offsets in code points. Findings of kind
    ``entropy`` also have a ``character_class`` and their maximum window entropy in ``bits``. The allow list applies
    only to that kind. Findings are sorted by start, with ties broken by the order of ``rules`` and then ``classes``.
    Findings from different rules may overlap.

    Null or empty text yields no findings. Runtime is linear in the text length, regardless of the number of secrets.
    Only ``text`` is read, so null ids and duplicate rows are scanned normally.
    """
    text = F.coalesce("text", F.lit(""))
    findings = [
        _find_rule_matches(text, rule, order) for order, rule in enumerate(rules)
    ]
    findings += [
        _find_high_entropy_runs(text, char_class, allow_list, order)
        for order, char_class in enumerate(classes, len(rules))
    ]
    return docs.withColumn(
        "secrets",
        F.transform(F.sort_array(F.concat(*findings)), lambda s: s.dropFields("order")),
    )


def mask_secrets(scanned_df: DataFrame, mask: str = MASK) -> DataFrame:
    """Replace each detected secret value in ``text`` with ``mask``. Documents without secrets are unchanged."""
    value_spans = merge_spans(F.col("secrets.value_start"), F.col("secrets.end"))
    masked_text = F.when(
        F.size("secrets") > 0, mask_spans(F.col("text"), value_spans, mask)
    )
    return scanned_df.withColumn("text", masked_text.otherwise(F.col("text")))


def max_window_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy, in bits per symbol, over all sliding windows of ``run``.

    The run must be at least one window long. With ``total`` as the sum of c * log2(c) over the window's symbol
    counts, the entropy is log2(window) - total / window. Advancing the window changes at most two counts, so only
    those terms of the sum need updating.
    """
    window_size = char_class.window
    terms = [count * math.log2(count or 1) for count in range(window_size + 2)]
    term_deltas = F.lit([after - before for before, after in zip(terms, terms[1:])])

    def encode_symbols(run_bytes: Column) -> Column:
        def encode_symbol_at(pos: Column) -> Column:
            return (
                F.position(
                    F.substring(run_bytes, pos, 1).cast("string"),
                    F.lit(char_class.symbols),
                )
                - 1
            )

        return F.transform(F.sequence(F.lit(1), F.length(run_bytes)), encode_symbol_at)

    def find_min_total(codes: Column) -> Column:
        def advance_window(state: Column, pos: Column) -> Column:
            counts = state["counts"]
            incoming = codes[pos]
            outgoing = F.get(codes, pos - window_size)
            delta = term_deltas[counts[incoming]] - F.coalesce(
                F.get(term_deltas, F.get(counts, outgoing) - 1), F.lit(0.0)
            )
            total = state["total"] + F.when(incoming == outgoing, 0.0).otherwise(delta)

            def update_count(count: Column, code: Column) -> Column:
                return (
                    count
                    + (code == incoming).cast("int")
                    - code.eqNullSafe(outgoing).cast("int")
                )

            min_total = F.least(state["lowest"], F.when(pos >= window_size - 1, total))
            return _window_state(F.transform(counts, update_count), total, min_total)

        initial_state = _window_state(
            F.array_repeat(F.lit(0), len(char_class.symbols)),
            F.lit(0.0),
            F.lit(math.inf),
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(codes) - 1), initial_state, advance_window
        )["lowest"]

    normalized = (
        F.translate(run, string.ascii_uppercase, string.ascii_lowercase)
        if char_class.ignore_case
        else run
    )
    return (
        math.log2(window_size)
        - let(let(normalized.cast("binary"), encode_symbols), find_min_total)
        / window_size
    )


def _window_state(counts: Column, total: Column, min_total: Column) -> Column:
    return F.struct(
        counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
    )


def _find_rule_matches(text: Column, rule: SecretRule, order: int) -> Column:
    def build_finding(match: Column) -> Column:
        value_start = match["end"] - F.length(
            F.regexp_extract(match["value"], rule.pattern, rule.group)
        )
        return _secret_struct(match, order, rule.kind, value_start)

    findings = F.transform(find_match_spans(text, rule.pattern), build_finding)
    return F.filter(
        findings,
        lambda secret: secret["end"] - secret["value_start"] >= rule.min_length,
    )


def _find_high_entropy_runs(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str], order: int
) -> Column:
    def build_finding(run: Column) -> Column:
        return _secret_struct(
            run,
            order,
            ENTROPY_KIND,
            run["start"],
            char_class.name,
            max_window_entropy(run["value"], char_class),
        )

    candidates = find_match_spans(text, char_class.pattern)
    if allow_list:
        allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)
        candidates = F.filter(
            candidates, lambda run: ~run["value"].rlike(allow_pattern)
        )
    return F.filter(
        F.transform(candidates, build_finding),
        lambda secret: secret["bits"] >= char_class.min_bits,
    )


def _secret_struct(
    span: Column,
    order: int,
    kind: str,
    value_start: Column,
    class_name: str | None = None,
    bits: Column | None = None,
) -> Column:
    return F.struct(
        span["start"].alias("start"),
        F.lit(order).alias("order"),
        span["end"].alias("end"),
        value_start.alias("value_start"),
        F.lit(kind).alias("kind"),
        F.lit(class_name).cast("string").alias("character_class"),
        F.lit(bits).cast("double").alias("bits"),
    )
