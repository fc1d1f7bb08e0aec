"""Readers for the store's tables.

Tables live as Parquet under one folder, one ``<name>.parquet`` per table.
Each is read with its fixed schema, so Catalyst prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table with its fixed, all-nullable schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


@dataclass
class Store:
    """The tables of one store folder, read lazily."""

    spark: SparkSession
    base_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def customers(self) -> DataFrame:
        return self.table("shop_customer")

    @property
    def products(self) -> DataFrame:
        return self.table("shop_product")

    @property
    def orders(self) -> DataFrame:
        return self.table("shop_order")

    @property
    def items(self) -> DataFrame:
        return self.table("shop_order_item")

    @property
    def feed(self) -> DataFrame:
        return self.table("shop_line_feed")

    @property
    def market_events(self) -> DataFrame:
        return self.table("market_event")

    @property
    def state_regions(self) -> DataFrame:
        return self.table("state_region")


def load_tables(spark: SparkSession, base_dir: str) -> Store:
    return Store(spark, base_dir)


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict | None = None,
                    num_partitions: int = 64, key: str = "id") -> DataFrame:
    """Reads one store table from a database over JDBC in parallel.

    The key's bounds are fetched first, then ``num_partitions`` tasks each
    read one key range, so no single connection streams the whole table.
    Columns are cast to the table's fixed schema.
    """
    props = dict(properties or {})
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {name}) b",
                              properties=props).first())
    schema = SCHEMAS[name]
    if bounds is None or bounds[0] is None:
        return spark.createDataFrame([], schema)
    df = spark.read.jdbc(url, name, column=key, lowerBound=int(bounds[0]),
                         upperBound=int(bounds[1]) + 1, numPartitions=num_partitions,
                         properties=props)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_jdbc_table(df: DataFrame, url: str, name: str, properties: dict | None = None,
                     batch_size: int = 5000, mode: str = "append") -> None:
    """Appends rows to a database table over JDBC in batched inserts, one
    connection per partition."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.mode(mode).jdbc(url, name, properties=props)
