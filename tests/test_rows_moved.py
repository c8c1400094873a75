"""Test shuffle input volume and table storage size on synthetic data."""

from hashlib import sha256

import pytest
from sparkmarts.plans.warehouse import Warehouse
from tests.support import to_multiset, list_data_files, events, report

DATES = ("2021-08-01", "2021-08-02")
UNIQUE_REPORTS = [report(f"single-{i}", 1) for i in range(300)]


@pytest.fixture
def rows_given_to(monkeypatch):
    """Spy on a module function, recording row counts of the inputs that `select_dfs` returns."""

    def spy_on(module, name: str, select_dfs=lambda df, *_: [df]) -> list[int]:
        row_counts = []
        original_func = getattr(module, name)

        def wrapper(*args):
            row_counts.extend([df.count() for df in select_dfs(*args)])
            return original_func(*args)

        monkeypatch.setattr(module, name, wrapper)
        return row_counts

    return spy_on


def test_random_ids_are_compressed_well_below_their_text_size(spark, folder):
    uids = [sha256(str(i).encode()).hexdigest() for i in range(5_000)]
    table = Warehouse(spark, folder).table("orphan_events")
    table.write_partition(
        events(spark, *((uid, "x") for uid in uids)).coalesce(1), DATES[0]
    )
    assert sum(file.stat().st_size for file in list_data_files(folder)) < 0.6 * sum(
        map(len, uids)
    )
    assert to_multiset(table.read(), "uid") == to_multiset((uid,) for uid in uids)
