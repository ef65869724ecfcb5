from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from starloom.session import create_small_df
from starloom.sources import tables
from starloom.sources.scratch import (
    materialize,
    materialize_with_count,
    materialized,
    new_scratch_path,
    release,
)
from starloom.sources.warehouse import TableSpec
from tests.builders import collect_sorted_rows

SPEC = TableSpec("scores", "name string, score int", key=("name",))


@pytest.fixture
def scores(spark):
    return lambda *rows: create_small_df(spark, rows, SPEC.schema)


def test_unwritten_table_reads_empty_by_spec_and_raises_by_name(warehouse):
    assert warehouse.read(SPEC).dtypes == [("name", "string"), ("score", "int")]
    assert warehouse.read(SPEC).isEmpty()
    with pytest.raises(FileNotFoundError):
        warehouse.read("scores")


def test_upsert_and_replace_overwrite_all_rows_for_matching_keys_only(
    warehouse, scores
):
    table = warehouse.table(SPEC)
    table.overwrite(scores(("a", 1), ("a", 1), ("b", 2), ("b", 2), ("c", 3), (None, 4)))
    table.upsert(scores(("a", 9), (None, 6)))
    table.replace(keys=scores(("a", 0), ("c", 0), ("absent", 0)), rows=scores(("a", 5)))
    assert collect_sorted_rows(table.read()) == [
        ("a", 5),
        ("b", 2),
        ("b", 2),
        (None, 6),
    ]

    table.append(scores(("a", 7)))
    table.upsert(scores(("c", 8)))
    assert collect_sorted_rows(warehouse.read("scores")) == [
        ("a", 5),
        ("a", 7),
        ("b", 2),
        ("b", 2),
        ("c", 8),
        (None, 6),
    ]


def test_failed_write_preserves_existing_rows_and_does_not_block_next_write(
    spark, warehouse, scores
):
    table = warehouse.table(SPEC)
    table.overwrite(scores(("a", 1)))
    failing_df = spark.range(8).selectExpr(
        "IF(id = 7, raise_error('lost input'), 'a') AS name", "int(id) AS score"
    )
    for write in (
        table.overwrite,
        table.upsert,
        table.append,
        partial(table.replace, scores(("a", 0))),
    ):
        with pytest.raises(Exception, match="lost input"):
            write(failing_df)
        assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.upsert(scores(("a", 2)))
    assert collect_sorted_rows(table.read()) == [("a", 2)]


def test_adopted_external_data_is_not_copied_or_modified(warehouse, scores, tmp_path):
    external_dir = tmp_path / "original data"
    scores(("a", 1), ("b", 2)).write.parquet(str(external_dir))
    original_contents = {file: file.read_bytes() for file in external_dir.iterdir()}
    table = warehouse.table(SPEC)
    table.adopt(str(external_dir))
    assert collect_sorted_rows(warehouse.read("scores")) == [("a", 1), ("b", 2)]
    assert not list(Path(table.path).rglob("*.parquet"))

    table.upsert(scores(("a", 3)))
    table.compact()
    assert collect_sorted_rows(table.read()) == [("a", 3), ("b", 2)]
    assert all(
        table.path in path
        for path in [*table.read().inputFiles(), *table.superseded_paths()]
    )
    assert original_contents == {
        file: file.read_bytes() for file in external_dir.iterdir()
    }


def test_append_rejects_schema_mismatch(warehouse, scores):
    with pytest.raises(ValueError, match="score:int"):
        warehouse.table(SPEC).append(scores(("a", 1)).withColumn("score", lit("high")))


def test_tagged_write_is_idempotent(warehouse, scores):
    for _ in range(2):
        warehouse.table(SPEC).append(scores(("a", 1)), tag="batch-1")
    assert collect_sorted_rows(warehouse.read(SPEC)) == [("a", 1)]


def test_reader_is_unaffected_by_a_later_overwrite(warehouse, scores):
    before_df = warehouse.publish(SPEC, scores(("a", 1)))
    after_df = warehouse.publish(SPEC, before_df.withColumn("score", col("score") + 1))
    assert (collect_sorted_rows(before_df), collect_sorted_rows(after_df)) == (
        [("a", 1)],
        [("a", 2)],
    )


def test_many_small_writes_are_compacted_without_removing_files(
    warehouse, scores, monkeypatch
):
    monkeypatch.setattr(tables, "SMALL_TABLE_BYTES", 0)
    table = warehouse.table(SPEC)
    for score, name in enumerate("cabab"):
        table.upsert(scores((name, score)))
    assert [load.kind for load in table.loads()] == ["full", "upsert"]
    assert collect_sorted_rows(table.read()) == [("a", 3), ("b", 4), ("c", 0)]
    assert [Path(path).exists() for path in table.superseded_paths()] == [True] * 4


def test_scratch_data_is_written_to_configured_checkpoint_dir(spark):
    [file] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_materialize_with_count_returns_zero_for_empty_result(spark):
    empty_df = spark.range(9).groupBy("id").count().filter("count > 1")
    assert materialize_with_count(empty_df.join(spark.range(9), "id"))[1] == 0


def test_temporary_scratch_data_is_removed(spark):
    with materialized(spark.range(1, numPartitions=1)) as df:
        file = Path(df.inputFiles()[0].removeprefix("file:"))
        assert file.exists()
    assert not file.exists()


def test_release_does_not_delete_warehouse_tables(warehouse, scores):
    release(warehouse.publish(SPEC, scores(("a", 1))))
    assert collect_sorted_rows(warehouse.read(SPEC)) == [("a", 1)]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context))
