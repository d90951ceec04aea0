"""Reading landing tables from a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from plateflow.sources.schemas import SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` under ``folder`` (``<folder>/<name>.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landing table under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class RawTables:
    """The landing tables of one folder, read lazily and once per object."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.folder, name)
        return self._cache[name]

    @property
    def users(self) -> DataFrame:
        return self["app_users"]

    @property
    def restaurants(self) -> DataFrame:
        return self["restaurants"]

    @property
    def events(self) -> DataFrame:
        return self["app_events"]

    @property
    def orders(self) -> DataFrame:
        return self["food_orders"]

    @property
    def erasures(self) -> DataFrame:
        return self["user_erasures"]

    @property
    def delistings(self) -> DataFrame:
        return self["restaurant_delistings"]
