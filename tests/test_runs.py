"""Test the output, reruns and recovery of the daily job and the backfill."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sparkmarts.operators.marts import build_complete_marts
from sparkmarts.plans.warehouse import MartTables
from sparkmarts.queries import storage
from sparkmarts.queries.dataset import Dataset
from sparkmarts.schemas import EVENTS, IMPRESSIONS
from tests.support import (
    to_multiset,
    report,
)

DATES = ("2021-08-07", "2021-08-08", "2021-08-09")

# Maps each table written by a run over all dates to the reference SQL for its expected rows.
SQL_NAME_BY_TABLE = {
    "impressions_clean": "silver_impressions",
    "events_clean": "silver_events",
    "duplicate_impression_uids": "duplicate_impression_uids",
    "deduplicated_impression_rows": "dedup_losers",
    "duplicate_event_pairs": "duplicate_event_pairs",
    "orphan_events": "orphan_events",
    "mart_by_mm_dma": "mart_by_mm_dma",
    "mart_by_site_id": "mart_by_site_id",
    "mart_by_hardware": "mart_by_hardware",
}


@pytest.fixture(scope="module")
def inputs(spark, odd_data):
    return Dataset(spark, odd_data).extract()


def test_mart_partitions_are_sorted_across_files(spark, configure, odd_data, folder):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    marts = MartTables(spark, folder)
    marts.write(build_complete_marts(Dataset(spark, odd_data).counted_survivors()))
    for table in marts.tables.values():
        files_per_partition = [
            sorted(partition.glob("*.parquet"))
            for partition in Path(table.path).glob("reg_date=*")
        ]
        assert max(map(len, files_per_partition)) > 1
        for files in files_per_partition:
            values = pq.read_table(files, partitioning=None)[table.sort_by].to_pylist()
            assert values == sorted(
                values, key=lambda value: (value is not None, value)
            )


def test_bronze_preserves_raw_rows_with_one_ingestion_timestamp_per_table(
    spark, odd_data
):
    bronze_df = storage.bronze_load(spark, odd_data)
    for name, schema in {"impressions": IMPRESSIONS, "ad_events": EVENTS}.items():
        table_df = bronze_df.filter(
            f"source_file = '{name}' AND ingestion_ts IS NOT NULL"
        )
        assert to_multiset(table_df, *schema.names) == to_multiset(
            Dataset(spark, odd_data).raw(name)
        )
        assert len(to_multiset(table_df, "ingestion_ts")) == 1
