from pathlib import Path

import pytest

from sparkmarts.cli import main
from sparkmarts.plans.warehouse import Warehouse
from tests.support import to_multiset, expected_rows

# Synthetic test data.
IMPRESSIONS_CSV = """reg_time,uid,fc_imp_chk,fc_time_chk,utmtr,mm_dma,osName,model,hardware,site_id
2021-08-01 10:00:00,a,0,1,2,501,iOS,iPhone,Mobile+Phone,www.news.example
2021-08-02 10:00:00,a,0,1,2,501,iOS,,Mobile+Phone,www.news.example
2021-08-02 11:00:00,b,0,1,2,,Windows,PC,Desktop,shop.example
"""
EVENTS_CSV = "uid,tag\na,fclick\nb,VLead\nc,fclick\n"

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run_arguments(tmp_path, folder) -> list[str]:
    Path(tmp_path, "x.csv").write_text(IMPRESSIONS_CSV)
    Path(tmp_path, "y.csv").write_text(EVENTS_CSV)
    input_args = ["--impressions", f"{tmp_path}/x.csv", "--events", f"{tmp_path}/y.csv"]
    return [*input_args, "--warehouse", folder]


def test_end_to_end_from_csv_to_exported_mart(
    run_arguments, tmp_path, folder, caplog, capsys
):
    main(["daily", *run_arguments])
    assert "ALL total_orphan_events=1" in caplog.text

    main(
        [
            "export",
            "--warehouse",
            folder,
            "--to",
            str(tmp_path),
            "--tables",
            "mart_by_hardware",
        ]
    )
    exported_files = sorted(Path(tmp_path, "mart_by_hardware.csv").rglob("*.csv"))
    assert [
        line for file in exported_files for line in file.read_text().splitlines()[1:]
    ] == [
        "2021-08-01,mobile_phone,1,1,0,0,0,0,0",
        "2021-08-02,desktop,1,0,0,0,1,0,0",
    ]

    main(
        [
            "inspect",
            "mart_by_site_id",
            "--warehouse",
            folder,
            "--order-by",
            "site_id",
            "--rows=1",
        ]
    )
    stdout = capsys.readouterr().out
    assert (
        "null_count" in stdout
        and "news.example" in stdout
        and "shop.example" not in stdout
    )


def test_backfill_counts_uid_once_per_date(spark, run_arguments, folder, caplog):
    main(
        [
            "backfill",
            *run_arguments,
            "--first-date=2021-08-01",
            "--last-date=2021-08-03",
        ]
    )
    silver_table = Warehouse(spark, folder).table("events_clean")
    assert to_multiset(silver_table.read(), "uid") == {("a",): 2, ("b",): 1}
    assert "2021-08-03: attempt 1 stored 0 impressions" in caplog.text


def test_warehouse_load_and_maintenance_commands(
    spark, run_arguments, odd_data, tmp_path, folder, caplog, capsys
):
    date_args = ["--first-date=2021-08-01", "--last-date=2021-08-02"]
    main(["gated", *run_arguments, *date_args, "--max-volume-change=0.9"])
    assert "2021-08-02 is held back" in caplog.text
    main(["reconcile", "--warehouse", folder, *date_args])
    stdout = capsys.readouterr().out
    assert "2021-08-02" in stdout and "2021-08-01" not in stdout

    main(["append", *run_arguments, "--format=csv-by-name", "--delivery=again"])
    main(["repair", "--warehouse", folder, *date_args])
    assert (
        "Repaired events_clean on 2021-08-01: 1 rows missing, 0 surplus, now 2"
        in caplog.text
    )

    spark.sql("SELECT 'a' AS uid").write.parquet(f"{tmp_path}/uids")
    main(["erase", "--warehouse", folder, "--uids", f"{tmp_path}/uids"])
    assert "bronze_impressions had 6 rows and has 2" in caplog.text

    feed_args = [
        f"--{name}s={odd_data}/{name}_feed.parquet" for name in ("impression", "event")
    ]
    main(
        [
            "night",
            *feed_args,
            "--warehouse",
            folder,
            "--night=2021-08-11",
            "--open-dates=2",
        ]
    )
    assert "completed 2021-08-09, 2021-08-10" in caplog.text


def test_check_csv_reports_malformed_lines_and_invalid_headers(tmp_path, capsys):
    Path(tmp_path, "x.csv").write_text(IMPRESSIONS_CSV + "cut,short\n")
    Path(tmp_path, "y.csv").write_text("tag,uid\n")
    main(
        [
            "check-csv",
            "--impressions",
            f"{tmp_path}/x.csv",
            "--events",
            f"{tmp_path}/y.csv",
        ]
    )
    stdout = capsys.readouterr().out
    assert "too_few_fields" in stdout and "wrong_order" in stdout


def test_live_bronze_ingests_each_file_once(spark, tmp_path, folder):
    Path(tmp_path, "x.csv").write_text(IMPRESSIONS_CSV)
    for _ in range(2):
        main(["live-bronze", "--impressions", f"{tmp_path}/x.csv", "--folder", folder])
    assert to_multiset(spark.read.parquet(f"{folder}/impressions"), "source_file") == {
        ("x.csv",): 3
    }


def test_runs_query_by_name(spark, odd_data, folder):
    main(["query", "orphan_causes", "--data", odd_data, "--to", folder])
    assert to_multiset(spark.read.parquet(folder)) == expected_rows(
        odd_data, "orphan_causes"
    )


def test_unknown_table_error_lists_available_tables(folder):
    with pytest.raises(ValueError, match="impressions_clean"):
        main(["inspect", "silver", "--warehouse", folder])
