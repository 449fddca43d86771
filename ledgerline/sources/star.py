"""Typed access to the sales star schema.

A :class:`Star` holds one lazy DataFrame per table. The line and return
facts can carry identical re-sent rows, so :attr:`Star.lines` and
:attr:`Star.returns` expose them de-duplicated; every report reads those.
"""

from __future__ import annotations

import copy
import functools
import os
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources import storage
from ledgerline.sources.schema import SCHEMAS, TABLES

#: Order lines that one task sorts or de-duplicates (some 300 MB), and the partitions below which
#: adaptive execution is left to choose their number.
TASK_ROWS = 250_000
FEW_PARTS = 8


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root`` (one Parquet file or folder per table)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw extract with its declared schema; nothing is inferred."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Star:
    """The eleven raw tables of one star schema, read lazily.

    Build it with :func:`read_star` from a folder, or from DataFrames with
    :meth:`from_frames` (tests, or tables already in memory). Without
    ``repeats`` no row of the given tables comes twice, so none is looked for.
    """

    def __init__(
        self,
        spark: SparkSession,
        frames: Mapping[str, DataFrame] | None = None,
        loader: Callable[[str], DataFrame] | None = None,
        n_lines: int | None = None,
        repeats: bool = True,
    ):
        self.spark = spark
        self._given = dict(frames or {})
        self._loader = loader
        self._loaded: dict[str, DataFrame] = {}
        self._cache: dict[str, DataFrame] = {}
        self._store: str | None = None
        self._n_lines = n_lines
        self._repeats = repeats

    def _table(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        if name not in self._loaded:
            if self._loader is None:
                raise KeyError(name)
            self._loaded[name] = self._loader(name)
        return self._loaded[name]

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "Star":
        """Wrap DataFrames, casting each to its declared schema; missing tables are empty."""
        typed = {}
        for name in TABLES:
            schema = SCHEMAS[name]
            if name in frames:
                df = frames[name]
                typed[name] = df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
            else:
                typed[name] = spark.createDataFrame([], schema)
        return cls(spark, typed)

    def raw(self, name: str) -> DataFrame:
        """A table exactly as read, repeated rows included."""
        return self._table(name)

    def spread(self, df: DataFrame, key: str) -> DataFrame:
        """``df``, with about as many rows as there are lines, hash-partitioned on ``key``.

        The number of partitions follows the number of lines, so what a task
        holds does not grow with the tables. Adaptive execution alone would
        merge partitions until there is one per core.
        """
        if self._n_lines is None:
            self._n_lines = self.raw("fact_order_line_items").count()
        parts = -(-self._n_lines // TASK_ROWS)
        return df.repartition(parts, key) if parts > FEW_PARTS else df.repartition(key)

    def distinct(self, name: str, partition_key: str | None = None) -> DataFrame:
        """A table with repeated identical rows kept once.

        With ``partition_key`` the rows are hash-partitioned on that column
        first (see :meth:`spread`). Copies share every column, so they meet in
        one partition and the de-duplication needs no second shuffle; a later
        join or aggregate on the same key reuses the partitioning too.
        """
        cache_key = f"{name}/{partition_key}"
        if cache_key not in self._cache:
            df = self._table(name)
            if partition_key is not None:
                df = self.spread(df, partition_key)
            self._cache[cache_key] = df.distinct() if self._repeats else df
        return self._cache[cache_key]

    def storing(self, folder: str) -> "Star":
        """This star, with each :func:`shared` frame written below ``folder`` once and read from there."""
        star = copy.copy(self)
        star._cache, star._store = {}, folder
        return star

    def shared(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """``build()``, or what it gave before if this star stores shared frames."""
        if self._store is None:
            return build()
        if name not in self._cache:
            path = f"{self._store}/{name}"
            storage.replacing(build()).option("compression", "zstd").parquet(path)
            self._cache[name] = self.spark.read.parquet(path)
        return self._cache[name]

    @property
    def stores(self) -> bool:
        """Whether this star writes :func:`shared` frames, so that they are worth computing for several reports."""
        return self._store is not None

    def stored(self, name: str) -> DataFrame | None:
        """The shared frame ``name``, if this star has written it."""
        return self._cache.get(name) if self._store is not None else None

    # Dimensions and bridges: keys are unique, rows come once.
    @property
    def regions(self) -> DataFrame:
        return self._table("dim_regions")

    @property
    def categories(self) -> DataFrame:
        return self._table("dim_categories")

    @property
    def reps(self) -> DataFrame:
        return self._table("dim_sales_reps")

    @property
    def customers(self) -> DataFrame:
        return self._table("dim_customers")

    @property
    def products(self) -> DataFrame:
        return self._table("dim_products")

    @property
    def orders(self) -> DataFrame:
        return self._table("fact_sales_orders")

    @property
    def quotas(self) -> DataFrame:
        return self._table("fact_quotas")

    @property
    def assignments(self) -> DataFrame:
        return self._table("rep_customer_assignments")

    @property
    def promotions(self) -> DataFrame:
        return self._table("product_promotions")

    # Facts that may hold re-sent copies: read de-duplicated.
    @property
    def lines(self) -> DataFrame:
        """Distinct order lines, partitioned by order_id (the key most joins use)."""
        return self.distinct("fact_order_line_items", "order_id")

    @property
    def returns(self) -> DataFrame:
        """Distinct returns, partitioned by line_item_id."""
        return self.distinct("fact_returns", "line_item_id")

    @property
    def line_keys(self) -> DataFrame:
        """line_item_id, order_id, product_id and quantity of each distinct line.

        Partitioned by line_item_id, ready to meet returns. Copies of a line
        share every column, so projecting before de-duplicating is exact and
        shuffles only four columns.
        """
        key = "fact_order_line_items/keys"
        if key not in self._cache:
            lines = self._table("fact_order_line_items").select("line_item_id", "order_id", "product_id", "quantity")
            self._cache[key] = self.spread(lines, "line_item_id").distinct()
        return self._cache[key]


def shared(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Mark a function of ``(star, ...)`` whose result several reports use."""

    @functools.wraps(build)
    def frame(star: Star, *args: str, **params: str) -> DataFrame:
        name = "-".join([build.__name__, *args, *params.values()])
        return star.shared(name, lambda: build(star, *args, **params))

    return frame


def read_star(spark: SparkSession, root: str) -> Star:
    """The eleven raw extracts below ``root``, each read with its declared schema when first used."""
    return Star(spark, loader=lambda name: read_table(spark, root, name))
