"""Test publishing tables to fixed paths, reading the published files without cleanmart."""

from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from cleanmart.plans import warehousing
from cleanmart.plans.sql import sql_for
from cleanmart.sources.publishing import Publication
from cleanmart.sources.store import Store
from tests.support import assert_same_rows, frame, query, start_new_run, stop


@pytest.fixture
def public(tmp_path) -> str:
    return str(tmp_path / "public")


def read_with_duckdb(path: str, extension: str = "parquet") -> duckdb.DuckDBPyRelation:
    return duckdb.sql(f"FROM '{path}/**/*.{extension}'")


def test_second_load_replaces_published_tables(spark, tiny_data, output, public):
    counts = warehousing.publish_warehouse(
        spark, tiny_data, output, publish_to=public
    ).collect()
    first_run, second_run = (
        [row[1:] for row in counts if row.run_number == run] for run in (1, 2)
    )
    assert_same_rows(first_run, query(tiny_data, sql_for("retail_etl")))

    store = Store(spark, output)
    assert_same_rows(
        second_run, [(name, store.table(name).read().count()) for name, _ in first_run]
    )
    stored_df = store.table("fact_orders").read().drop("month_key")
    assert_same_rows(read_with_duckdb(f"{public}/fact_orders").fetchall(), stored_df)
    assert Publication(store, public).leftovers() == []


def test_publish_preserves_empty_table_columns_and_multiline_csv_values(
    spark, output, public
):
    store = Store(spark, output)
    df = frame(spark, "id bigint, note string", [(1, 'a\n"b"')])
    store.table("notes").replace(df, "csv")
    store.table("no_notes").replace(df.limit(0), "csv")
    store.table("no_rows").replace(df.limit(0), partition_by=["note"])
    Publication(store, public).publish(["notes", "no_notes", "no_rows"])
    assert read_with_duckdb(f"{public}/notes", "csv").fetchall() == [(1, 'a\n"b"')]
    for relation in (
        read_with_duckdb(f"{public}/no_notes", "csv"),
        read_with_duckdb(f"{public}/no_rows"),
    ):
        assert (relation.columns, relation.fetchall()) == (["id", "note"], [])


def test_publish_recovers_after_interruption(spark, output, public, monkeypatch):
    store = Store(spark, output)

    def load_and_publish(n_rows: int) -> list[int]:
        for name in "ab":
            store.table(name).replace(spark.range(n_rows))
        Publication(store, public).publish("ab")
        return [len(read_with_duckdb(f"{public}/{name}")) for name in "ab"]

    assert load_and_publish(1) == [1, 1]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Publication, "_swap_in", stop)
        load_and_publish(2)
    assert len(read_with_duckdb(f"{public}/a")) == 1
    assert load_and_publish(3) == load_and_publish(3) == [3, 3]
    assert Publication(store, public).leftovers() == []


def test_output_from_previous_runs_is_listed_but_not_deleted(
    spark, output, public, monkeypatch
):
    publication = Publication(Store(spark, output), public)
    for n_rows in (1, 2):
        start_new_run(monkeypatch)
        publication.store.table("a").replace(spark.range(n_rows))
        publication.publish(["a"])
    assert len(read_with_duckdb(f"{public}/a")) == 2
    assert [len(read_with_duckdb(path)) for path in publication.leftovers()] == [1, 1]
    assert all(Path(path).is_dir() for path in publication.leftovers())


def test_tables_are_stored_compressed_and_csv_is_published_uncompressed(
    spark, output, public
):
    def get_size_bytes(path: str) -> int:
        return sum(file.stat().st_size for file in Path(path).rglob("part-*"))

    store = Store(spark, output)
    ids_df = spark.range(0, 50_000, numPartitions=1)
    store.table("ids").replace(ids_df)
    store.table("listed").replace(ids_df, "csv")
    Publication(store, public).publish(["ids", "listed"])
    assert get_size_bytes(f"{output}/ids") < 50_000
    assert get_size_bytes(f"{output}/listed") < get_size_bytes(f"{public}/listed") / 2
    (published_file,) = Path(f"{public}/ids").glob("part-*")
    assert pq.read_metadata(published_file).row_group(0).column(0).compression == "ZSTD"
    assert_same_rows(read_with_duckdb(f"{public}/ids").fetchall(), ids_df)
    assert_same_rows(read_with_duckdb(f"{public}/listed", "csv").fetchall(), ids_df)
