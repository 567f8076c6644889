"""Pseudonymize PII with synthetic surrogates that keep text realistic and preserve referential integrity."""

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlab.llm.frames import (
    with_arrow_columns,
    skew_aware_lookup,
    unused_column_name,
    checkpoint_to_parquet,
)
from offerlab.llm.pii_mentions import (
    IDENTIFIER_PREFILTER,
    NAME_PREFILTER,
    find_mentions,
)
from offerlab.llm.pii_surrogates import match_mention_format, generate_surrogate
from offerlab.runtime import materialize, union_all

MAX_ATTEMPTS = 40

_MENTIONS = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "entity": pa.string()})
)
_SURROGATES = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "kind": pa.string()})
)
_SURROGATES_DDL = "array<struct<start int, end int, kind string>>"


def pseudonymize_pii(docs: DataFrame, secret: str) -> DataFrame:
    """Replace names, addresses, and phone, card, IBAN and SSN numbers in ``text`` with surrogates.

    Addresses cover email, IPv4, IPv6 and MAC addresses, and street addresses with a house number.

    A surrogate preserves the original's kind, script and format, and a name's gender. Within the table, each
    entity maps to one unique surrogate regardless of spelling, and no surrogate equals a real value mentioned
    in the table. The same ``secret`` gives the same surrogates across tables, except where collisions occur.
    The ``surrogates`` column lists their ``start``, ``end`` and ``kind``, with code point offsets into the new text.

    Texts without PII, including null and empty ones, are left unchanged and are not shuffled. The rest are written
    to the shared scratch directory, which must be as restricted as the corpus. Long texts are scanned in full.
    No other column is read, so null ids and duplicate rows need no special handling.
    """
    if not secret:
        raise ValueError("Surrogates need a secret key")
    mentions_col, row_id_col, mapping_col = (
        unused_column_name(docs, name) for name in ("mentions", "row", "chosen")
    )
    scanned = with_arrow_columns(
        docs,
        f"{mentions_col} array<struct<start int, end int, entity string>>",
        _find_mentions_batch,
        "text",
    )
    pii_docs = materialize(
        scanned.filter(F.size(mentions_col) > 0).withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )

    doc_entities = pii_docs.select(
        row_id_col,
        F.explode(F.array_distinct(F.col(mentions_col)["entity"])).alias("entity"),
    )
    surrogate_lookup = assign_surrogates(
        doc_entities.groupBy("entity").agg(F.count("*").alias("copies")), secret
    )
    pairs = skew_aware_lookup(
        doc_entities, surrogate_lookup, "entity", "surrogate", salt=F.col(row_id_col)
    )
    doc_mappings = pairs.groupBy(row_id_col).agg(
        F.collect_list(F.struct("entity", "surrogate")).alias(mapping_col)
    )
    schema = f"text string, surrogates {_SURROGATES_DDL}"
    rewritten = with_arrow_columns(
        pii_docs.join(doc_mappings, row_id_col),
        schema,
        _rewrite_batch,
        "text",
        mentions_col,
        mapping_col,
    )

    unchanged = scanned.filter(F.size(mentions_col) == 0).withColumn(
        "surrogates", F.array().cast(_SURROGATES_DDL)
    )
    return unchanged.drop(mentions_col).union(
        rewritten.drop(mentions_col, row_id_col, mapping_col)
    )


def assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """Assign each distinct ``entity, copies`` row a unique ``surrogate`` that does not match any real value.

    Each attempt generates one candidate per pending entity. If several collide on an unused value, the entity
    that sorts first gets it. Entities left without a surrogate are retried.
    """
    pending = checkpoint_to_parquet(entities, "entities")
    reserved = pending.select(F.split("entity", ":", 2)[1].alias("surrogate"))
    assignments = []
    for attempt in range(MAX_ATTEMPTS):
        candidates = with_arrow_columns(
            pending,
            "surrogate string",
            partial(_generate_surrogates_batch, secret.encode(), attempt),
            "entity",
        )
        grouped_candidates = candidates.join(reserved, "surrogate", "anti").groupBy(
            "surrogate"
        )
        accepted = grouped_candidates.agg(
            F.min(F.struct("entity", "copies")).alias("winner")
        ).select("winner.*", "surrogate")
        assignments.append(checkpoint_to_parquet(accepted, "surrogates"))
        if assignments[-1].count() == pending.count():
            return union_all(assignments)
        pending = checkpoint_to_parquet(
            pending.join(assignments[-1], "entity", "anti"), "entities"
        )
        reserved = reserved.union(assignments[-1].select("surrogate"))
    raise RuntimeError(
        f"{pending.count()} entities found no free surrogate of their format in {MAX_ATTEMPTS} attempts"
    )


def _find_mentions_batch(texts: pa.Array) -> tuple[pa.ListArray]:
    prefilter_masks = (
        pc.match_substring_regex(texts, pattern).to_pylist()
        for pattern in (IDENTIFIER_PREFILTER, NAME_PREFILTER)
    )
    mentions = [
        find_mentions(text.as_py(), *flags) if any(flags) else []
        for text, *flags in zip(texts, *prefilter_masks)
    ]
    return (pa.array(mentions, _MENTIONS),)


def _generate_surrogates_batch(
    secret: bytes, attempt: int, entities: pa.Array
) -> tuple[pa.Array]:
    return (
        pa.array(
            [
                generate_surrogate(entity, secret, attempt)
                for entity in entities.to_pylist()
            ]
        ),
    )


def _rewrite_batch(
    texts: pa.Array, mentions: pa.ListArray, chosen: pa.ListArray
) -> tuple[pa.Array, pa.ListArray]:
    new_texts, spans = zip(
        *map(_rewrite_text, texts.to_pylist(), mentions.to_pylist(), chosen.to_pylist())
    )
    return pa.array(new_texts), pa.array(spans, _SURROGATES)


def _rewrite_text(
    text: str, mentions: list[dict], chosen: list[dict]
) -> tuple[str, list[tuple[int, int, str]]]:
    surrogates = {pair["entity"]: pair["surrogate"] for pair in chosen}
    parts, spans, cursor, shift = [], [], 0, 0
    for mention in mentions:
        start, end, entity = mention.values()
        kind = entity.partition(":")[0]
        replacement = match_mention_format(surrogates[entity], kind, text[start:end])
        parts += [text[cursor:start], replacement]
        spans.append((start + shift, start + shift + len(replacement), kind))
        cursor = end
        shift = shift + len(replacement) - (end - start)
    return "".join(parts) + text[cursor:], spans
