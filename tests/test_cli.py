"""End-to-end CLI tests, from argument parsing to the output tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from termtide import cli
from termtide.plans.runs import ExtractError
from termtide.registry import all_queries
from termtide.sources.csv_snapshots import csv_header
from termtide.sources.datasets import dataset_path
from termtide.sources.sandbox import Sandbox
from termtide.sources.tables import Table
from tests.support import assert_same_rows, sunday


def run(sandbox: Sandbox, *args: object) -> int:
    table_args = [
        f"--{layer}={sandbox.table_name(layer)}"
        for layer in ("raw", "staging", "final")
    ]
    return cli.main([*map(str, args), *table_args], sandbox.spark)


@pytest.fixture
def landing(tmp_path):
    record = "Alpha,40,5,10,15,30,2023-01-01,2023-01-08,2023-01-08"
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "twice.csv").write_text("\n".join([csv_header(), record, record]))
    return landing_dir


def test_strict_check_returns_failure_exit_code_until_raw_is_compacted(
    sandbox, landing
):
    assert run(sandbox, "csv", landing, "--strict") == cli.EXIT_CHECK_FAILED
    assert run(sandbox, "compact-raw") == 0
    assert run(sandbox, "check", "--strict") == 0


def test_maintenance_commands_leave_valid_final_table_unchanged(
    sandbox, warehouse, landing
):
    run(sandbox, "csv", landing)
    expected = warehouse.final.read().collect()
    assert run(sandbox, "reload", sunday(0), sunday(1)) == 0
    load_commands = ("resume", "resume --incremental", "rebuild", "replay", "history")
    for command in (*load_commands, "repair-staging", "merge-revisions", "merge-files"):
        assert run(sandbox, *command.split()) == 0
        assert_same_rows(warehouse.final.read(), expected)
    assert warehouse.history.read().count() == len(expected) == 5


def test_csv_files_are_ingested_once_unless_all_flag_is_set(
    sandbox, warehouse, landing
):
    for options, expected_count in [((), 2), ((), 2), (("--all",), 4)]:
        run(sandbox, "csv", landing, *options)
        assert warehouse.raw.read().count() == expected_count


def test_prepare_transform_and_inspect_run_as_standalone_commands(sandbox, warehouse):
    warehouse.raw.ensure().append(
        sandbox.read("raw_interest").filter("geoname = 'Steady'")
    )
    assert (
        run(sandbox, "prepare")
        == run(sandbox, "inspect", "--layer=staging", "--strict")
        == 0
    )
    assert not warehouse.final.exists()
    assert run(sandbox, "transform") == run(sandbox, "inspect", "--strict") == 0

    warehouse.raw.append(sandbox.read("raw_interest").filter("vpn = 0").limit(1))
    assert run(sandbox, "stepwise", "--strict") == cli.EXIT_CHECK_FAILED
    assert warehouse.staging.read().count() == warehouse.final.read().count() == 25


@pytest.mark.parametrize("command", ["export", "check"])
def test_read_commands_recover_interrupted_compaction_first(
    spark, sandbox, warehouse, landing, tmp_path, monkeypatch, caplog, command
):
    def fail_mid_overwrite(table, *_args, **_kwargs):
        table.drop_partitions(table.partitions())
        raise OSError("the cluster went away")

    run(sandbox, "csv", landing)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "overwrite_partitions", fail_mid_overwrite)
        run(sandbox, "compact-raw")
    if command == "export":
        run(sandbox, "export", tmp_path / "export")
        assert spark.read.parquet(str(tmp_path / "export" / "parquet")).count() == 1
    else:
        run(sandbox, "check")
        assert "layer='raw', row_count=1," in caplog.text


def test_scheduled_weeks_support_repull_and_add_terms(sandbox, warehouse):
    log_path, requests_path = (
        dataset_path(sandbox.data_dir, name) for name in ("search_log", "run_requests")
    )
    assert run(sandbox, "scheduled", log_path, requests_path) == 0
    assert (
        run(sandbox, "repull", log_path, "--since", sunday(5), "--until", sunday(6))
        == 0
    )
    assert run(sandbox, "add-terms", log_path, "free vpn") == 0
    new_term_df = warehouse.final.read().filter("search_term = 'free vpn'")
    assert warehouse.final.partitions_of(new_term_df) == {
        sunday(n) for n in (-1, 0, 1, 2, 5)
    }


def test_export_can_be_imported_into_another_warehouse(
    spark, sandbox, warehouse, landing, tmp_path
):
    target_sandbox = Sandbox(spark, sandbox.data_dir)
    run(sandbox, "csv", landing)
    run(sandbox, "export", tmp_path / "export", "--format=csv")
    run(target_sandbox, "import", tmp_path / "export", "--format=csv")
    assert_same_rows(target_sandbox.warehouse().raw.read(), warehouse.raw.read())


def test_loads_from_search_log_with_custom_terms(sandbox, warehouse):
    log_path = dataset_path(sandbox.data_dir, "search_log")
    term_args = ["--term=proxy", "--term=free vpn", "--demote=proxy"]
    run(
        sandbox,
        "backfill",
        log_path,
        "--since",
        sunday(0),
        "--until",
        sunday(1),
        *term_args,
    )
    run(
        sandbox,
        "manual",
        log_path,
        '{"start_date": "2023-01-08", "end_date": "2023-01-10"}',
        *term_args,
    )
    assert warehouse.final.partitions() == {sunday(0), sunday(1)}
    assert {row.search_term for row in warehouse.final.read().collect()} == {
        "proxy",
        "free vpn",
    }


def test_batch_and_streaming_loads_can_share_raw_table(sandbox, warehouse, tmp_path):
    landing_dir = tmp_path / "waiting"
    sandbox.read("snapshot_rows").filter("geoname = 'Clean'").write.parquet(
        str(landing_dir)
    )
    run(sandbox, "weekly", landing_dir)
    run(sandbox, "stream", landing_dir, "--checkpoint", tmp_path / "checkpoint")
    assert (warehouse.raw.read().count(), warehouse.final.read().count()) == (2, 5)
    with pytest.raises(ExtractError):
        run(sandbox, "weekly", tmp_path / "missing")


def test_retry_with_new_only_passes_raw_check(sandbox):
    snapshot_path = dataset_path(sandbox.data_dir, "snapshot_rows")
    assert [
        run(sandbox, "weekly", snapshot_path, "--new-only", "--strict")
        for _ in range(2)
    ] == [0, 0]


def test_follow_streams_landing_directory_into_table(spark, sandbox, tmp_path):
    landing_dir = str(tmp_path / "pulls")
    table_name = sandbox.table_name("ranking")
    sandbox.read("raw_interest").write.parquet(landing_dir)
    sink_args = ["--table", table_name, "--checkpoint", str(tmp_path / "checkpoint")]
    assert cli.main(["follow", "latest-ranking", landing_dir, *sink_args], spark) == 0
    expected_df = all_queries()["latest_ranking"](spark, sandbox.data_dir)
    assert_same_rows(spark.table(table_name).select(*expected_df.columns), expected_df)


def test_queries_can_be_listed_and_run(spark, awkward_folder, tmp_path, capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
    output = str(tmp_path / "board")
    cli.main(["query", "rank_board", awkward_folder, "--output", output], spark)
    assert_same_rows(
        spark.read.parquet(output), all_queries()["rank_board"](spark, awkward_folder)
    )


def test_command_cleans_up_temporary_databases_and_checkpoints(
    spark, awkward_folder, tmp_path
):
    def list_checkpoints_and_databases() -> set:
        checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
        return {*checkpoint_dir.iterdir(), *spark.sql("SHOW DATABASES").collect()}

    before = list_checkpoints_and_databases()
    output = str(tmp_path / "repaired")
    assert (
        cli.main(["query", "repair_staging", awkward_folder, "--output", output], spark)
        == 0
    )
    assert list_checkpoints_and_databases() == before
    assert not spark.read.parquet(output).isEmpty()
