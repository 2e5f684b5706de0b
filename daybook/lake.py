"""Storage layout for the tables of a data lake environment."""

from pyspark.sql import SparkSession

from daybook.datasets import Dataset
from daybook.sources.landing import LandingZone
from daybook.sources.tables import PartitionedTable


class Lake:
    """The tables of one environment under a storage root, which can be any URI Spark supports.

    Raw drops, the generator's run log and data quality results are shared by all environments.
    Bronze, silver and gold are stored under ``<storage_root>/<env>``.
    """

    def __init__(self, spark: SparkSession, env: str, storage_root: str):
        if not env:
            raise ValueError("an environment name is required")
        if not storage_root:
            raise ValueError("a storage root is required")
        self.spark = spark
        self.env = env.lower()
        self.storage_root = str(storage_root).rstrip("/")

    @property
    def run_log_path(self) -> str:
        """Path of the append-only log of generator runs."""
        return f"{self.storage_root}/raw/_generator_runs"

    @property
    def dq_results_path(self) -> str:
        """Path of the append-only log of data quality results."""
        return f"{self.storage_root}/quality/dq_results"

    def path(self, layer: str, name: str) -> str:
        """Return the path of a table in this environment."""
        return f"{self.storage_root}/{self.env}/{layer}/{name}"

    def raw(self, dataset: Dataset) -> LandingZone:
        """Return the landing zone for the dataset's daily JSON Lines drops."""
        return LandingZone(self.spark, f"{self.storage_root}/raw/{dataset.name}")

    def bronze(self, dataset: Dataset) -> PartitionedTable:
        """Return the bronze table: all rows, including duplicates, partitioned by ingest date."""
        return PartitionedTable(self.spark, self.path("bronze", dataset.name))

    def history(self, dataset: Dataset) -> PartitionedTable:
        """Return the silver history table: the latest version per key and ingest date."""
        return PartitionedTable(
            self.spark, self.path("silver", f"{dataset.name}_history")
        )
