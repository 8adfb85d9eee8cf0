"""Full and sampled exports of the star schema for tools outside the warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64
from pyspark.sql.types import StructType

from tillstar.operators.joins import (
    TILE_ROWS,
    lookup_join,
    lookup_join_all,
    deduplicate_by_key,
)
from tillstar.schema import (
    DIM_DATE,
    FACT_SALES,
    RELATIONSHIPS,
    STAR_TABLES,
    Relationship,
    Star,
)
from tillstar.session import run_concurrently
from tillstar.sources.csv_files import read_csv, write_csv
from tillstar.sources.schema_files import read_schema, write_schema
from tillstar.sources.stored import store
from tillstar.sources.tables import table_path

# Estimated size of one name in a Parquet dictionary.
_NAME_BYTES = 32
_HIGH_CARDINALITY_COLUMNS = (
    "order_line_key",
    "order_id",
    "order_timestamp",
    "sales_amount",
    "profit_amount",
)
# Keep the on-disk size of a denormalised row stable as the dimensions grow. Parquet falls back to
# plain encoding when a dictionary is full or the first page has too few repeated values, so use
# large pages and size each dictionary for the rows held by one lookup join task.
# Dictionary encoding is disabled for high-cardinality columns, where it would only waste memory.
DENORMALISED_ENCODING = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.dictionary.page.size": str(TILE_ROWS * _NAME_BYTES),
    "parquet.page.row.count.limit": "100000",
    "parquet.page.size": str(4 * 1024**2),
    **{
        f"parquet.enable.dictionary#{name}": "false"
        for name in _HIGH_CARDINALITY_COLUMNS
    },
}


def denormalise_star(star: Star) -> DataFrame:
    """Join the attributes of all four dimensions onto the fact table, preserving its totals."""
    dimensions = {
        rel.fact_column: deduplicate_by_key(
            star.parent(rel), rel.fact_column, rel.dimension.attributes
        )
        for rel in RELATIONSHIPS
    }
    attributes = [name for rel in RELATIONSHIPS for name in rel.dimension.attributes]
    joined = lookup_join_all(star.fact_sales, dimensions, tiled=True)
    return joined.select(*star.fact_sales.columns, *attributes)


def export_csv(
    rows: DataFrame, folder: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Write ``rows`` as CSV files with a schema file and return the data read back from them."""
    spark = rows.sparkSession
    write_csv(rows, f"{folder}/{name}")
    write_schema(spark, folder, name, schema or rows.schema)
    return read_csv(spark, f"{folder}/{name}", read_schema(spark, folder, name))


def export_star(star: Star, folder: str) -> Star:
    """Export all five star schema tables with ``export_csv``."""
    exports = [
        partial(export_csv, star[t], folder, t.name, t.schema) for t in STAR_TABLES
    ]
    read_back = run_concurrently(star.fact_sales.sparkSession, exports)
    return Star(**{table.name: df for table, df in zip(STAR_TABLES, read_back)})


def is_sampled(fraction: float, seed: int) -> Column:
    """Return a deterministic sampling predicate based only on the customer key and the seed."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A sample cannot hold a fraction of {fraction}")
    uniform = shiftrightunsigned(xxhash64(lit(seed), "customer_key"), 11) / float(2**53)
    return uniform < fraction


def write_sample(star: Star, folder: str, fraction: float, seed: int) -> Star:
    """Write a sample of complete customer histories as a star schema that any job can read.

    The customer, product and location dimensions keep exactly the rows that the sampled fact
    references. The date dimension is written in full.
    """
    fact = store(
        star.fact_sales.filter(is_sampled(fraction, seed)),
        table_path(folder, FACT_SALES),
    )

    def write_dimension(rel: Relationship) -> DataFrame:
        df, key = star[rel.dimension], rel.fact_column
        if rel.dimension is not DIM_DATE:
            df = lookup_join(df, fact.select(key).distinct(), key, "left_semi")
        return store(df, table_path(folder, rel.dimension))

    written = run_concurrently(
        fact.sparkSession, [partial(write_dimension, r) for r in RELATIONSHIPS]
    )
    dimensions = {rel.dimension.name: df for rel, df in zip(RELATIONSHIPS, written)}
    return Star(fact_sales=fact, **dimensions)
