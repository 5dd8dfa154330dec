"""Test table storage, staging directories and concurrent actions."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cleanmart.runtime.parallel import run_concurrently
from cleanmart.runtime.scratch import shared_folder, stage, temporary_stages
from cleanmart.sources.store import Store
from tests.support import assert_same_rows, frame, start_new_run, stop


def test_replace_and_append_are_visible_to_other_readers(spark, output):
    writer = Store(spark, output).table("t")
    reader = Store(spark, output).table("t")
    assert reader.read_or_empty("id bigint").isEmpty()
    writer.replace(spark.range(5))
    assert reader.read().count() == 5
    writer.replace(writer.read().filter("id < 2"))
    writer.append(spark.range(7, 8))
    assert_same_rows(reader.read(), [(0,), (1,), (7,)])
    with pytest.raises(ValueError):
        writer.append(spark.range(1).toDF("other"))


def test_read_combines_partitioned_appends_including_empty_batches(spark, output):
    table = Store(spark, output).table("t")
    for batch_df in (spark.range(0), spark.range(3), spark.range(0), spark.range(3, 5)):
        table.append(
            batch_df.select((F.col("id") % 2).alias("part"), "id"),
            partition_by=["part"],
        )
    assert_same_rows(table.read(), [(i % 2, i) for i in range(5)])


def test_failed_load_leaves_table_unchanged(spark, output):
    table = Store(spark, output).table("t")
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(spark.range(8).filter(F.assert_true(F.col("id") < 7).isNull()))
    assert_same_rows(Store(spark, output).table("t").read(), [(0,), (1,)])
    assert len(table.unused_folders()) == 1


def test_publishing_together_commits_atomically(spark, output):
    def get_committed_counts() -> dict[str, int]:
        return {
            table.name: table.read().count() for table in Store(spark, output).tables()
        }

    store = Store(spark, output)
    with store.publishing_together():
        store.table("a").replace(spark.range(1))
        store.table("a").append(spark.range(1))
        store.table("b").replace(store.table("a").read())
        assert get_committed_counts() == {}
    assert get_committed_counts() == {"a": 2, "b": 2}

    with pytest.raises(InterruptedError), store.publishing_together():
        store.table("a").replace(spark.range(9))
        stop()
    assert (
        get_committed_counts() == {"a": 2, "b": 2}
        and store.table("a").read().count() == 2
    )


def test_discard_replaced_loads_deletes_only_current_run_output(
    spark, output, monkeypatch
):
    previous_run = Store(spark, output).table("t")
    current_run = Store(spark, output).table("t")
    previous_run.replace(spark.range(1))
    start_new_run(monkeypatch)
    previous_run_dirs = previous_run.folders()
    current_run.replace(spark.range(2))
    current_run.replace(spark.range(3))
    current_run.discard_replaced_loads()
    assert current_run.unused_folders() == previous_run_dirs
    assert current_run.read().count() == 3


def test_csv_round_trip_preserves_edge_case_strings(spark, output):
    # Synthetic strings chosen to stress CSV quoting, escaping and parsing.
    texts = [
        " padded\t",
        'say "hi"',
        '"',
        '""',
        "a,b",
        "line\nbreak",
        "crlf\r\nend\r",
        "back\\slash\\",
        '\\"',
        '"\0"',
        "#comment",
        "\xa0я🎁",
        "null",
        "x" * 10_000,
        None,
    ]
    records = [(text, text) for text in texts]
    table = Store(spark, output).table("t")
    assert_same_rows(
        table.replace(frame(spark, "a string, b string", records), "csv"), records
    )


def test_staging_uses_shared_folder_and_cleans_up_temporary_files(spark):
    root_dir = urlsplit(shared_folder(spark)).path
    assert all(
        urlsplit(uri).path.startswith(root_dir)
        for uri in stage(spark.range(3)).inputFiles()
    )
    with temporary_stages():
        (staged_df,) = run_concurrently(spark, lambda: stage(spark.range(3)))
        staged_file = Path(urlsplit(staged_df.inputFiles()[0]).path)
        assert staged_df.count() == 3
    assert not staged_file.exists() and Path(root_dir).exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_run_concurrently_preserves_result_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(InterruptedError):
        run_concurrently(spark, spark.range(3).count, stop)
