"""The headerless text exports: ``user,item,rating`` preferences and ``user,item,score`` recommendations.

An export is written and marked in ``_<name>.editions`` beside its folder, and then renamed into place. So the
folder never holds a part of one, wherever a run stops. The export that it replaces moves there and is kept.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlab.sources.folders import Folder

_MARKER = "_OFFERLAB_EXPORT"
_EXPORT_FILES = f"{{part-*.csv,.*.crc,_SUCCESS,{_MARKER}}}"


def _check_replaceable(folder: Folder) -> None:
    """Raise if the path contains anything but a previous export, including another job's complete or partial CSVs."""
    if folder.is_file() or folder.count("*") != (
        folder.count(_EXPORT_FILES) if folder.exists(_MARKER) else 0
    ):
        raise FileExistsError(
            f"{folder.path} holds files that are not an earlier export"
        )


def _export(rows: DataFrame, path: str) -> None:
    target = Folder(rows.sparkSession, path)
    _check_replaceable(target)
    parent_path, _, name = target.full_path().rpartition("/")
    parent = Folder(rows.sparkSession, f"{parent_path}/.")
    staging_dir = f"_{name}.editions/{uuid.uuid4().hex[:12]}"
    rows.write.option("maxRecordsPerFile", 0).csv(f"{parent_path}/{staging_dir}")
    parent.publish_text(f"{staging_dir}/{_MARKER}", "")
    if parent.exists(name):
        _check_replaceable(target)
        parent.rename(name, f"{staging_dir}-predecessor")
    parent.rename(staging_dir, name)


def write_preferences(ratings: DataFrame, path: str) -> None:
    """Overwrite the export at ``path`` with one line per rating, unordered. Doubles keep full precision."""
    _export(ratings.select("user_id", "item_id", "rating"), path)


def read_preferences(spark: SparkSession, path: str) -> DataFrame:
    """Read the ratings exported by ``write_preferences``."""
    return spark.read.csv(
        path, schema="user_id bigint, item_id bigint, rating double", mode="FAILFAST"
    )


def write_recommendations(top: DataFrame, path: str) -> None:
    """Overwrite the export at ``path``. Each user's recommendations are contiguous in one file, best first."""
    ordered = top.repartition("user_id").sortWithinPartitions("user_id", "position")
    _export(ordered.select("user_id", "item_id", "score"), path)


def read_recommendations(spark: SparkSession, path: str) -> DataFrame:
    """Read exported recommendations, deriving a 1-based ``position`` per user from file order."""
    lines = spark.read.csv(
        path, schema="user_id bigint, item_id bigint, score double", mode="FAILFAST"
    )
    indexed = lines.selectExpr(
        "*",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line",
    )
    position = F.row_number().over(
        Window.partitionBy("user_id").orderBy("split", "line")
    )
    return indexed.select("user_id", position.alias("position"), "item_id", "score")
