"""Top-k lists: each row's highest-scoring candidates, stored in one array so that a task emits only those.

An entry is (cost, id, score). The cost is the negated, optionally rounded score, so an ascending
sort puts the highest score first and breaks ties by lowest id.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlab.functions.arrays import top_k_indices, to_lists

TOP_K_LIST_TYPE = "array<struct<cost: double, id: bigint, score: double>>"


def to_top_k_lists(
    sort_scores: np.ndarray, ids: np.ndarray, scores: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Build a top-k list column from consecutive groups of entries, each already sorted best first."""
    entries = pa.StructArray.from_arrays(
        [0.0 - sort_scores, ids, scores], names=["cost", "id", "score"]
    )
    return to_lists(entries, lengths)


def top_k_per_row(
    scores: np.ndarray, ids: np.ndarray, k: int, decimals: int | None = None
) -> pa.Array:
    """Select the top ``k`` entries per row of ``scores``, whose columns correspond to the ascending ``ids``.

    If ``decimals`` is set, scores that are equal after rounding to that many places are treated as ties.
    """
    sort_scores = (
        scores
        if decimals is None
        else np.trunc(scores * 10.0**decimals + np.copysign(0.5, scores))
    )
    rows, columns = top_k_indices(sort_scores, k)
    lengths = np.bincount(rows, minlength=len(scores))
    return to_top_k_lists(
        sort_scores[rows, columns], ids[columns], scores[rows, columns], lengths
    )


def merge_top_k_lists(k: int) -> Column:
    """Merge a group's ``best`` lists and keep the top ``k`` entries. The lists must not share ids."""
    return F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias("best")


def explode_top_k_lists(
    df: DataFrame, id_col: str, score_col: str = "score"
) -> DataFrame:
    """Explode the ``best`` column into one row per entry, with a 1-based ``position``."""
    other_cols = [name for name in df.columns if name != "best"]
    return df.select(*other_cols, F.posexplode("best")).selectExpr(
        *other_cols,
        "pos + 1 AS position",
        f"col.id AS {id_col}",
        f"col.score AS {score_col}",
    )
