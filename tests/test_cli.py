"""End-to-end tests for the daily CLI workflows."""

import json

import pytest

from placelink.cli import EXIT_CHECKS_FAILED, main
from placelink.queries.catalog import discover_queries
from placelink.sources.warehouse import Warehouse
from tests.support import collect_sorted_rows

HEADER = "id,name,latitude,longitude,updated_at\n"
GI = "A1,Fournil,48.8566,2.3522,2024-03-31T20:00:00Z\nA2,Meridien,45.1,-0.0001,2024-03-31T20:00:00Z\n"
TH = "B1,Fournils,48.8566,2.3522,2024-03-31T20:00:00Z\nB2,Meridien,45.1,0.0001,2024-03-31T20:00:00Z\n"


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr("placelink.cli.build_session", lambda: spark)


@pytest.fixture
def lists(tmp_path):
    for source, rows in (("gi", GI), ("th", TH)):
        (tmp_path / f"{source}.csv").write_text(HEADER + rows)
    splittable_csv_args = ["--option", "multiLine", "false"]
    return [
        f"--gi={tmp_path}/gi.csv",
        f"--th={tmp_path}/th.csv",
        "--format=csv",
        "--text-ids",
        *splittable_csv_args,
    ]


def test_build_recover_publish_and_read(spark, tmp_path, lists):
    root_arg = f"--root={tmp_path}/main"
    assert main(["build", *lists, root_arg, "--run-at=2024-04-01"]) == 0
    assert main(["recover", root_arg, "--run-at=2024-04-01T12:00"]) == 0
    assert main(["publish", root_arg]) == 0
    assert (
        main(
            [
                "sql",
                "SELECT store_name FROM matched_stores",
                root_arg,
                f"--output={tmp_path}/names",
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/names")) == [
        ("Fournil",),
        ("Meridien",),
    ]

    (tmp_path / "rule.json").write_text(json.dumps({"threshold": 99}))
    trial_args = [
        "trial",
        "stores_unified",
        f"--upstream={tmp_path}/main",
        f"--root={tmp_path}/trial",
    ]
    assert main([*trial_args, f"--rule={tmp_path}/rule.json"]) == 0
    assert (
        Warehouse(spark, f"{tmp_path}/trial")
        .dimension.read()
        .filter("record_status = 'MATCHED'")
        .isEmpty()
    )
    assert len(Warehouse(spark, f"{tmp_path}/main").dimension.versions()) == 2


def test_merge_retire_and_monitor(spark, tmp_path, lists):
    root_arg = f"--root={tmp_path}/main"
    assert (
        main(
            [
                "refresh",
                "gi_prepared",
                f"--list={tmp_path}/gi.csv",
                *lists[2:],
                root_arg,
                "--run-at=2024-03-31",
            ]
        )
        == 0
    )
    assert main(["merge", *lists, root_arg, "--run-at=2024-04-01"]) == 0
    assert main(["retire", root_arg, "--run-at=2024-04-02"]) == 0
    assert main(["monitor", root_arg]) == 0
    metrics_df = (
        Warehouse(spark, f"{tmp_path}/main")
        .table("etl", "stores_unified_daily_metrics")
        .read()
    )
    assert collect_sorted_rows(
        metrics_df.filter("series = 'volume:MATCHED'"), "value"
    ) == [(1,)]


def test_refresh_reclean_and_purge_each_register_a_version(spark, tmp_path):
    for source, store_name in (("gi", "Brenac"), ("th", "Entreprise Brenac")):
        (tmp_path / f"{source}.csv").write_text(
            f"{HEADER}1,{store_name},48.8566,2.3522,\n"
        )
    (tmp_path / "feed.csv").write_text(
        f"delivery_id,batch_no,source,{HEADER}1,1,TH,1,TO DELETE,,,\n"
    )
    root_arg = f"--root={tmp_path}/main"
    gi_path = f"{tmp_path}/gi.csv"
    th_path = f"{tmp_path}/th.csv"
    for command in (
        ["reclean", "ETS", "--rebuild-from", gi_path, th_path],
        ["refresh", "gi_prepared", f"--list={gi_path}", "--full-refresh"],
        ["refresh", "th_prepared", f"--list={th_path}", "--full-refresh"],
        ["refresh", "stores_unified"],
        ["reclean", "Entreprise"],
        ["purge", f"--feed={tmp_path}/feed.csv"],
    ):
        assert main([*command, root_arg, "--format=csv"]) == 0
    assert main(["versions", root_arg, f"--output={tmp_path}/runs"]) == 0
    runs = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/runs"),
        "run_no",
        "run_kind",
        "added_ids",
        "removed_ids",
    )
    assert runs == [
        (0, "BUILD", 2, 0),
        (1, "INCREMENTAL", 0, 0),
        (2, "REMATCH", 1, 2),
        (3, "PURGE", 1, 1),
    ]


def test_freshness_command_fails_on_stale_sources(lists):
    assert main(["freshness", *lists, "--run-at=2024-04-01"]) == 0
    assert main(["freshness", *lists, "--run-at=2024-04-05"]) == EXIT_CHECKS_FAILED


def test_queries_command_lists_all_queries(capsys):
    main(["queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )
