from pathlib import Path
from types import SimpleNamespace

import pytest

from sparkmarts.runtime.parallel import run_concurrently
from sparkmarts.runtime.scratch import (
    CHECKPOINT_SETTING,
    drop_materialized,
    new_folder,
    get_scratch_folder,
    materialize,
    materialize_step,
)
from sparkmarts.schemas import INT, STRING, schema_of
from sparkmarts.sources import files
from sparkmarts.sources.tables import Table
from tests.support import Interrupted, to_multiset, list_data_files, create_df

SCHEMA = schema_of(value=INT, label=STRING)


@pytest.fixture
def table(spark, folder):
    table = Table(spark, folder, SCHEMA, "label")
    table.overwrite(
        create_df(spark, [(1, "2021-08-01"), (2, "2021-08-02"), (3, None)], SCHEMA)
    )
    return table


def mock_cluster_session(conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_missing_table_reads_as_empty(spark, folder):
    df = Table(spark, folder, SCHEMA, "label").read()
    assert (df.columns, df.collect()) == (SCHEMA.names, [])


def test_partition_column_keeps_declared_type(table):
    assert to_multiset(table.read(["2021-08-01", None, "absent"])) == to_multiset(
        [(1, "2021-08-01"), (3, None)]
    )


def test_replace_overwrites_or_clears_only_target_partitions(spark, table):
    untouched_files = list_data_files(f"{table.path}/label=2021-08-02")
    table.replace(create_df(spark, [(9, "2021-08-01")], SCHEMA), ["2021-08-01", None])
    assert to_multiset(table.read()) == to_multiset(
        [(9, "2021-08-01"), (2, "2021-08-02")]
    )
    assert list_data_files(f"{table.path}/label=2021-08-02") == untouched_files


def test_cleared_partition_can_be_rewritten(spark, table):
    table.clear(table.partitions())
    table.replace(create_df(spark, [(7, None)], SCHEMA), [None])
    assert to_multiset(table.read()) == to_multiset([(7, None)])


def test_overwrite_drops_old_partitions_even_in_dynamic_overwrite_mode(
    spark, configure, table
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    table.overwrite(create_df(spark, [(9, "ALL")], SCHEMA))
    assert table.partitions() == {"ALL"}


def test_writes_log_row_counts_and_failures_log_the_path(
    spark, table, tmp_path, caplog
):
    caplog.set_level("INFO", "sparkmarts")
    table.replace(create_df(spark, [(7, "a"), (7, "a")], SCHEMA), ["a"])
    table.replace(create_df(spark, [], SCHEMA), ["a"])
    assert caplog.messages == [
        f"Wrote {row_count} rows to {table.path} (overwrite)" for row_count in (2, 0)
    ]

    Path(tmp_path, "file").touch()
    with pytest.raises(Exception, match="(?i)mkdirs|directory"):
        Table(spark, f"{tmp_path}/file/below", SCHEMA).overwrite(table.read())
    assert caplog.messages[-1].startswith(f"Could not write {tmp_path}/file/below")


def test_read_json_returns_none_for_truncated_file(spark, tmp_path):
    json_path = Path(tmp_path, "note.json")
    json_path.write_text('{"finished": ["2021-')
    assert files.read_json(spark, str(json_path)) is None


def test_scratch_folder_uses_configured_checkpoint_dir_on_cluster():
    session = mock_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert new_folder(session, "job").startswith("hdfs:///shared/job-")


def test_drop_materialized_only_drops_scratch_tables_owned_by_this_process(
    spark, table
):
    materialized_df = materialize(table.read(), partition_by="label")
    assert to_multiset(materialized_df) == to_multiset(table.read())
    drop_materialized(materialized_df)
    assert not any(files.exists(spark, file) for file in materialized_df.inputFiles())
    with pytest.raises(KeyError):
        drop_materialized(table.read())


def test_materialize_step_drops_only_its_own_intermediates(spark, table):
    upstream_df = materialize(table.read())
    intermediate_dfs = []

    def step():
        drop_materialized(materialize(upstream_df))
        intermediate_dfs.append(materialize(upstream_df))
        intermediate_dfs.append(materialize_step(lambda: intermediate_dfs[0]))
        return intermediate_dfs[1]

    assert (
        to_multiset(materialize_step(step))
        == to_multiset(upstream_df)
        == to_multiset(table.read())
    )
    assert not any(
        files.exists(spark, file) for df in intermediate_dfs for file in df.inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_scratch_folder(mock_cluster_session({}))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    def fail():
        raise Interrupted

    counts = []
    with pytest.raises(Interrupted):
        run_concurrently(spark, [fail, lambda: counts.append(spark.range(3).count())])
    assert counts == [3]
