"""Tests for warehouse maintenance jobs: nightly runs, the quality gate, repair and erasure."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from sparkmarts.plans.gate import QualityGate, QualityThresholds
from tests.support import (
    list_data_files,
    events,
    report,
    write_small_inputs,
)

DATES = ("2021-08-01", "2021-08-02")


def list_files_for_date(folder: str, day: str) -> set[Path]:
    return {file for file in list_data_files(folder) if day in file.parent.name}


def test_quality_gate_passes_dates_at_threshold_and_blocks_dates_beyond_it(
    spark, tmp_path, folder
):
    uids_by_day = {1: "00123", 2: "01234", 3: "0012"}
    impressions = [
        report(uid, day) for day, uids in uids_by_day.items() for uid in uids
    ]
    inputs = write_small_inputs(tmp_path, impressions, [("0", "x")])
    gate = QualityGate(spark, folder)
    assert gate.run(*inputs, "2021-08-01", "2021-08-04") == ["2021-08-03", "2021-08-04"]
    assert sorted(row[1:] for row in gate.report().collect()) == [
        (0, 0, 0, "empty,volume", 0, 0),
        (3, 1, 1, "duplicates,volume", 0, 3),
        (4, 1, 1, "", 3, 0),
        (5, 0, 1, "", 3, 0),
    ]

    published_files = list_data_files(f"{folder}/gold")
    gate.run(
        *inputs, "2021-08-01", "2021-08-01", QualityThresholds(max_loser_share=0.2)
    )
    gate.run(
        *inputs, "2021-08-03", "2021-08-03", QualityThresholds(max_loser_share=0.5)
    )
    row_counts = [row[-2:] for row in sorted(gate.report().collect())]
    assert row_counts == [
        (3, 3),
        (3, 0),
        (3, 0),
        (0, 0),
    ] and published_files < list_data_files(folder)
