"""Test shuffle volume of the full star join when dimensions are too large to broadcast."""

from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from tests.support import (
    line,
    get_physical_plan,
    settings,
    count_shuffled_rows,
    collect_tuples,
    write_tables,
)
from tillstar.plans.publishing import jobs
from tillstar.sources.stored import store

LINE_COUNT = 4000


@pytest.fixture
def star_dir(tmp_path):
    return write_tables(
        tmp_path / "in",
        fact_sales=[
            line("2024-01-01", n, customer_key=f"c{n % 50}", product_key=f"p{n % 30}")
            for n in range(LINE_COUNT)
        ],
        dim_customers=[
            {"customer_key": f"c{n}", "segment": f"s{n}"} for n in range(50)
        ],
        dim_products=[{"product_key": f"p{n}", "category": f"k{n}"} for n in range(30)],
        dim_locations=[{"location_key": "G"}],
        dim_date=[{"date_key": "2024-01-01"}],
    )


def assert_joined(df):
    actual = sorted(collect_tuples(df, "sales_amount", "segment", "category"))
    assert actual == [(n, f"s{n % 50}", f"k{n % 30}") for n in range(LINE_COUNT)]


def test_star_join_shuffles_fact_once_without_sort_merge_join(
    spark, like_a_cluster, star_dir
):
    joined_df = jobs.star_join(spark, star_dir)
    assert LINE_COUNT < count_shuffled_rows(joined_df) < 1.5 * LINE_COUNT
    assert "SortMergeJoin" not in get_physical_plan(joined_df)
    assert_joined(joined_df)


def test_extract_shuffles_fact_once_before_writing(
    spark, like_a_cluster, star_dir, monkeypatch
):
    shuffled_row_counts = []

    def store_spy(df, path):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return store(df, path)

    monkeypatch.setattr(jobs, "store", store_spy)
    assert_joined(jobs.export_bi_extract(spark, star_dir))
    assert LINE_COUNT < sum(shuffled_row_counts) < 1.5 * LINE_COUNT


def read_column_chunk_metadata(output_dir, column):
    footers = [
        pq.read_metadata(path) for path in output_dir.glob("bi_extract/*.parquet")
    ]
    return [
        footer.row_group(group_index).column(footer.schema.names.index(column))
        for footer in footers
        for group_index in range(footer.num_row_groups)
    ]


def test_extract_dictionary_encodes_large_dimension_names(spark, tmp_path):
    # Synthetic incompressible names, 1.6 MB in total.
    names = {f"p{n}": sha256(str(n).encode()).hexdigest()[:40] for n in range(40_000)}
    data_dir = write_tables(
        tmp_path / "in",
        fact_sales=[line("2024-01-01", 1, product_key=key) for key in names] * 4,
        dim_products=[
            {"product_key": key, "product_name": name} for key, name in names.items()
        ],
    )
    jobs.export_bi_extract(spark, data_dir, str(tmp_path))

    size_bytes = sum(
        chunk.total_uncompressed_size
        for chunk in read_column_chunk_metadata(tmp_path, "product_name")
    )
    assert size_bytes < 1.5 * sum(map(len, names.values()))
    extract_df = spark.read.parquet(str(tmp_path / "bi_extract"))
    assert sorted(collect_tuples(extract_df, "product_key", "product_name")) == sorted(
        [*names.items()] * 4
    )


@pytest.mark.parametrize(
    ("chosen", "codec"),
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "gzip"}, "GZIP")],
)
def test_extract_respects_and_preserves_session_config(
    spark, star_dir, tmp_path, chosen, codec
):
    with settings(spark, chosen):
        original_conf = spark.conf.getAll
        assert_joined(jobs.export_bi_extract(spark, star_dir, str(tmp_path)))
        assert spark.conf.getAll == original_conf
    assert {
        chunk.compression for chunk in read_column_chunk_metadata(tmp_path, "segment")
    } == {codec}
