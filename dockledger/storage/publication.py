"""Publish a mart to downstream consumers, one complete load at a time."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from dockledger.functions.text import sql_text
from dockledger.schemas import INVENTORY_TABLE, ORDERS_TABLE
from dockledger.storage.files import REPLACED_DIR, Location
from dockledger.storage.mart import Mart
from dockledger.storage.scratch import create_scratch_dir

_TABLES = {"orders": ORDERS_TABLE, "inventory": INVENTORY_TABLE}
_STAGING_DIR = "_drafts"
_COMMENT = "Published by dockledger"


class Publication:
    """A mart published at the stable path ``<folder>/current``.

    Each load is written to a staging directory, from which an interrupted job can resume, and is
    published by renaming it. Readers never see partial outputs or a mix of two loads, provided
    renames are atomic, as on HDFS and mounted disks. Loads are identified by a digest of their
    tables, so republishing the same load does not create a duplicate.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (folder or create_scratch_dir(spark)).rstrip("/")
        self.current = Mart(spark, f"{self.folder}/current")

    def find(self, label: str) -> Mart | None:
        """Return the current or staged mart with both tables marked ``label``, if any."""
        for mart in (self.current, *self._drafts()):
            if all(marker.exists() for marker in self._markers(mart, label)):
                return mart
        return None

    def label(self, mart: Mart, label: str) -> None:
        """Write a marker file to each table in the mart. Replacing a table removes its markers."""
        for marker in self._markers(mart, label):
            marker.touch()

    def draft(self, write_tables: Callable[[Mart], str]) -> Mart:
        """Stage both tables together and return the mart in which to complete the load.

        ``write_tables`` returns the tables' digest. An existing mart with that digest is reused.
        """
        with Location(self.spark, self.folder).temporary_child("_loading") as temp_dir:
            temp_mart = Mart(self.spark, f"{temp_dir}/draft")
            digest = write_tables(temp_mart)
            if existing_mart := self.find(digest):
                return existing_mart
            self.label(temp_mart, digest)
            staged_mart = Mart(self.spark, f"{self.folder}/{_STAGING_DIR}/{digest}")
            self._move(temp_mart, staged_mart)
            return staged_mart

    def publish(self, mart: Mart) -> None:
        """Promote a fully staged mart to current and archive the previous load."""
        if mart.folder != self.current.folder:
            self._move(mart, self.current)

    def register(self, database: str) -> None:
        """Register ``orders`` and ``inventory`` in the catalog so any session can query them.

        If a table of the same name was registered elsewhere, leave it unchanged and raise an error.
        """
        self.spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])
        for name, ddl in _TABLES.items():
            table = f"`{database}`.{name}"
            location = sql_text(
                Location(self.spark, self.current.table_path(name)).qualified()
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet "
                f"COMMENT '{_COMMENT}' LOCATION {location}"
            )
            if self.spark.catalog.getTable(table).description != _COMMENT:
                raise ValueError(
                    f"{table} belongs to someone else; name another database"
                )
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
            self.spark.catalog.refreshTable(table)

    def superseded_folders(self) -> list[str]:
        """List archived loads and outputs for a retention job to expire."""
        archived_loads = Mart(self.spark, self.folder).superseded_folders()
        return archived_loads + self.current.superseded_folders()

    def _drafts(self) -> list[Mart]:
        names = Location(self.spark, f"{self.folder}/{_STAGING_DIR}").folders()
        return [
            Mart(self.spark, f"{self.folder}/{_STAGING_DIR}/{name}") for name in names
        ]

    def _markers(self, mart: Mart, label: str) -> list[Location]:
        return [
            Location(self.spark, f"{mart.table_path(name)}/_load-{label}")
            for name in _TABLES
        ]

    def _move(self, source: Mart, target: Mart) -> None:
        Location(self.spark, source.folder).take_place_of(
            target.folder, f"{self.folder}/{REPLACED_DIR}"
        )
