"""Input tables for the built-in queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.datasets import ITEMS, ORDERS, RETURNS, RUN_LOG_COLUMNS, Dataset
from daybook.lake import Lake
from daybook.sources.files import Location
from daybook.sources.tables import validate_table_path

_PREFIXES = {ORDERS.name: "order", ITEMS.name: "item", RETURNS.name: "return"}


class InputTables:
    """Typed readers for a directory of exports, one ``<name>.parquet`` per table.

    The directory may instead be a lake's ``<storage_root>/<env>``. In that case, feeds are read
    from bronze, drops and the run log from the raw layer, and only the other tables from exports.
    Explicit schemas avoid a Spark job to infer the schema from Parquet footers.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        storage_root, _, env = self.folder.rpartition("/")
        is_lake = Location(spark, f"{self.folder}/bronze").exists()
        self._lake = Lake(spark, env, storage_root or ".") if is_lake else None

    def feed(self, dataset: Dataset) -> DataFrame:
        """Read all ingested rows of a dataset, typed but not cleaned."""
        if self._lake:
            return self._lake.bronze(dataset).read()
        return self.spark.read.schema(dataset.schema).parquet(self.feed_path(dataset))

    def feed_path(self, dataset: Dataset) -> str:
        """Return the path of a dataset's feed."""
        if self._lake:
            return self._lake.bronze(dataset).path
        return self._path(f"{_PREFIXES[dataset.name]}_feed")

    def drops(self, dataset: Dataset) -> DataFrame:
        """Read the raw lines from a dataset's landing zone."""
        if self._lake:
            lines = self._lake.raw(dataset).read_lines()
            return lines.select(F.monotonically_increasing_id().alias("line_id"), "*")
        schema = (
            "line_id bigint, folder_date string, file_name string, line_text string"
        )
        return self._read(f"{_PREFIXES[dataset.name]}_drops", schema)

    def orders(self) -> DataFrame:
        """Read all ingested order versions."""
        return self.feed(ORDERS)

    def items(self) -> DataFrame:
        """Read all ingested order items."""
        return self.feed(ITEMS)

    def returns(self) -> DataFrame:
        """Read all ingested return records."""
        return self.feed(RETURNS)

    def erasure_requests(self) -> DataFrame:
        """Read customer data erasure requests, one row per request."""
        schema = "request_id bigint, customer_id string, requested_at timestamp"
        return self._read("erasure_requests", schema)

    def runs(self) -> DataFrame:
        """Read the producers' run log, one row per run."""
        path = self._lake.run_log_path if self._lake else self._path("feed_runs")
        return self.spark.read.schema(RUN_LOG_COLUMNS).parquet(
            validate_table_path(self.spark, path)
        )

    def customers(self) -> DataFrame:
        """Read the customer dimension, one row per customer."""
        return self._read("customer_pool", "customer_id string, country string")

    def catalog(self) -> DataFrame:
        """Read the product catalog, one row per product with its list price."""
        schema = (
            "product_id string, product_name string, category string, unit_price double"
        )
        return self._read("product_catalog", schema)

    def table(self, name: str) -> DataFrame:
        """Read any other table by name, inferring the schema from its files."""
        return self.spark.read.parquet(self._path(name))

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
