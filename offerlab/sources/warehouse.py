"""Typed access to the warehouse: a directory with one ``<name>.parquet`` file or directory per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlab.defaults import RANKS, SERVING_RANK
from offerlab.operators.model import FactorModel
from offerlab.sources.feeds import ARCHIVE_SCHEMA, Feed
from offerlab.sources.folders import Folder
from offerlab.sources.layouts import WIDE, Layout, parse_and_validate, select_valid_rows

TRANSACTION_SCHEMA = f"{WIDE.schema}, received_at timestamp_ntz"
REQUEST_SCHEMA = "user_id bigint, requested_at timestamp_ntz"


@dataclass(frozen=True)
class Warehouse:
    """Reader for the warehouse tables. Explicit schemas avoid a Spark job for schema inference."""

    spark: SparkSession
    folder: str

    def _path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))

    def has(self, name: str) -> bool:
        return Folder(self.spark, self.folder).exists(f"{name}.parquet")

    def whole(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files, for jobs that copy it."""
        return self.spark.read.parquet(self._path(name))

    @property
    def transactions(self) -> DataFrame:
        """The loaded purchase history. May contain duplicates, and every column but ``received_at`` is nullable."""
        return self._read("card_transactions", TRANSACTION_SCHEMA)

    @property
    def catalog(self) -> DataFrame:
        """The loaded category descriptions. Ids may be missing or duplicated."""
        return self._read("category_catalog", "item_id bigint, description string")

    @property
    def requests(self) -> DataFrame:
        """The offer requests to serve. May contain duplicates and nulls."""
        return self._read("offer_requests", REQUEST_SCHEMA)

    @property
    def stored_offers(self) -> DataFrame:
        """The offers written by previous runs."""
        return self._read("stored_offers", "user_id bigint, mcc string, rating double")

    def model(self, rank: int = SERVING_RANK) -> FactorModel:
        """Load the stored model with the given rank."""

        def read_factors(name: str) -> DataFrame:
            factors = self._read(
                f"{name}_factors",
                f"{name}_id bigint, model_rank int, features array<float>",
            )
            return factors.filter(F.col("model_rank") == rank).drop("model_rank")

        return FactorModel(rank, read_factors("user"), read_factors("item"))

    def models(self) -> list[FactorModel]:
        """Load all stored models in ascending order of rank."""
        return [self.model(rank) for rank in RANKS]

    def feed(self, layout: Layout) -> Feed:
        """Return the feed for a layout's archived files awaiting ingestion."""
        return Feed(self._path(f"{layout.name}_lines"), layout)

    def lines(self, layout: Layout) -> DataFrame:
        """Read the raw lines of a layout's archived files."""
        return self._read(f"{layout.name}_lines", ARCHIVE_SCHEMA)

    def arrivals(self, layout: Layout, *columns: str) -> DataFrame:
        """Return the given columns of a layout's valid archived lines, for reporting without ingesting them."""
        return select_valid_rows(
            parse_and_validate(self.lines(layout), layout, columns)
        ).select(*columns)
