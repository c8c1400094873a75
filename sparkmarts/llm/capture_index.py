"""Build a sorted index of all captures in a directory of archives with an external merge sort.

1. Read each archive into sorted *runs* of bounded size, stored in blocks.
2. Sample the runs at regular intervals to choose splitters for ranges of roughly equal size
   (Shi and Schaeffer, "Parallel sorting by regular sampling", 1992). Splitters are full sort keys,
   so the history of a frequently captured URL is spread across ranges to avoid skew.
3. Split the blocks at the splitters, then merge each range's runs in one task with a loser tree
   (Knuth, The Art of Computer Programming, section 5.4.1). Entries are never re-sorted.
"""

import re
from bisect import bisect
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sparkmarts.llm.batches import chunk_by_size
from sparkmarts.llm.frames import with_running_totals
from sparkmarts.llm.task_files import read_manifest, repartition_by_file
from sparkmarts.llm.warc import CAPTURE_SCHEMA, read_captures
from sparkmarts.runtime.scratch import materialize
from sparkmarts.runtime.settings import shuffle_partitions
from sparkmarts.sources import files

Item = TypeVar("Item")
Entry = dict[str, Any]

_SORT_COLUMNS = ("url_key", "timestamp", "file", "offset")
_sort_key = itemgetter(*_SORT_COLUMNS)
_ENTRY_SCHEMA = CAPTURE_SCHEMA.insert(0, pa.field("url_key", pa.string()))
_BLOCK_SCHEMA = pa.schema(
    {"run": "string", "block": "int64", "entries": pa.list_(pa.struct(_ENTRY_SCHEMA))}
)
_SLICE_SCHEMA = pa.schema(
    [*_BLOCK_SCHEMA, ("range", pa.int64()), ("carried", pa.int64())]
)
_INDEX_SCHEMA = pa.schema(
    [*_ENTRY_SCHEMA, ("position", pa.int64()), ("capture_no", pa.int64())]
)
_ENTRIES_PER_BLOCK = 2048
_SAMPLES_PER_RANGE = 64
_URL_PATTERN = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)([^/?#]*)([^?#]*)\??([^#]*)"
)
_EXHAUSTED = object()


def build_capture_index(
    spark: SparkSession, path: str, run_size: int = 100_000, range_size: int = 250_000
) -> DataFrame:
    """Return one row per archived capture, with `url_key` and the `warc.CAPTURE_SCHEMA` columns.

    `position` is the 0-based rank by URL key and timestamp, with ties broken by file and offset.
    `capture_no` is the 1-based rank within the URL key. Each task sorts at most `run_size` entries
    at a time and merges about `range_size`; neither setting affects the result.
    """
    manifest = read_manifest(spark, path)
    build_runs = partial(
        _build_sorted_runs, folder_url=files.url(spark, path), run_size=run_size
    )
    blocks = materialize(
        repartition_by_file(manifest).mapInArrow(
            build_runs, from_arrow_schema(_BLOCK_SCHEMA)
        )
    )

    num_captures = manifest.agg(F.zeroifnull(F.sum("captures"))).first()[0]
    splitters = _sample_range_bounds(
        blocks, min(range_size, num_captures // shuffle_partitions(spark) + 1)
    )
    split_blocks = partial(_split_blocks_by_range, splitters=splitters)
    slices = materialize(
        blocks.mapInArrow(split_blocks, from_arrow_schema(_SLICE_SCHEMA))
    )
    range_offsets = _compute_range_offsets(slices, splitters)

    def merge_range(key: tuple[pa.Scalar, ...], slices: pa.Table) -> pa.Table:
        slices = slices.sort_by([("run", "ascending"), ("block", "ascending")])
        by_run = groupby(
            zip(slices["run"].to_pylist(), slices["entries"]), itemgetter(0)
        )
        runs = [
            _unpack_blocks([block for _, block in run_blocks])
            for _, run_blocks in by_run
        ]
        entries = _number_entries(
            merge_runs(runs, _sort_key), *range_offsets[key[0].as_py()]
        )
        to_batch = partial(pa.RecordBatch.from_pylist, schema=_INDEX_SCHEMA)
        return pa.Table.from_batches(
            map(to_batch, _chunk_by_count(entries, _ENTRIES_PER_BLOCK)), _INDEX_SCHEMA
        )

    ranges = slices.repartitionByRange(len(splitters) + 1, "range").groupBy("range")
    return ranges.applyInArrow(merge_range, from_arrow_schema(_INDEX_SCHEMA))


def url_key(url: str) -> str:
    """Return a SURT key that sorts a domain's pages together: `org,example)/path?a=1&b=2`.

    Lowercases, sorts query parameters, and strips scheme, user, "www.", default ports and fragment.
    """
    host, port, path, query = _URL_PATTERN.match(url.lower()).groups()
    domain = ",".join(reversed(host.removeprefix("www.").split(".")))
    sorted_query = query and "?" + "&".join(sorted(query.split("&")))
    return (
        f"{domain}{'' if port in (':80', ':443') else port}){path or '/'}{sorted_query}"
    )


def merge_runs(
    runs: Sequence[Iterable[Item]], key: Callable[[Item], Any]
) -> Iterator[Item]:
    """Merge sorted runs with a loser tree, breaking ties in favour of the earlier run.

    Each run is a leaf, and each internal node stores the loser of its comparison, so advancing
    the winning run takes one comparison per level on the path from its leaf to the root.
    """
    iterators = list(map(iter, runs))
    num_runs = len(runs)

    def read_next(run_idx: int) -> tuple:
        item = next(iterators[run_idx], _EXHAUSTED)
        return (
            (True, run_idx) if item is _EXHAUSTED else (False, key(item), run_idx, item)
        )

    if not num_runs:
        return
    heads = list(map(read_next, range(num_runs)))
    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in reversed(range(1, num_runs)):
        child_winners = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = sorted(child_winners, key=heads.__getitem__)
    winner = winners[1]
    while not heads[winner][0]:
        yield heads[winner][-1]
        heads[winner] = read_next(winner)
        node = (num_runs + winner) // 2
        while node:
            if heads[losers[node]] < heads[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2


def _build_sorted_runs(
    batches: Iterable[pa.RecordBatch], folder_url: str, run_size: int
) -> Iterator[pa.RecordBatch]:
    for file in (file for batch in batches for file in batch["file"].to_pylist()):
        captures = read_captures(folder_url, file)
        entries = (
            {**row, "url_key": url_key(row["url"]), "payload": None} for row in captures
        )
        for run_idx, run_entries in enumerate(_chunk_by_count(entries, run_size)):
            for block_idx, block_entries in enumerate(
                _chunk_by_count(sorted(run_entries, key=_sort_key), _ENTRIES_PER_BLOCK)
            ):
                row = {
                    "run": f"{file}/{run_idx}",
                    "block": block_idx,
                    "entries": block_entries,
                }
                yield pa.RecordBatch.from_pylist([row], _BLOCK_SCHEMA)


def _sample_range_bounds(blocks: DataFrame, range_size: int) -> list[tuple]:
    """Return the starting sort key of each range after the first. Only these keys are collected."""
    step = max(range_size // _SAMPLES_PER_RANGE, 1)
    # Hash each block's sampling offset so that short blocks are sampled proportionally.
    sample_expr = f"filter(entries, (entry, at) -> pmod(at + bigint(hash(run, block)), {step}) = 0)"
    samples = blocks.selectExpr(f"inline({sample_expr})").select(*_SORT_COLUMNS)
    ranked, _ = with_running_totals(samples, _SORT_COLUMNS, {"rank": F.lit(1)})
    bounds = ranked.where(f"rank > 0 AND rank % {range_size // step} = 0").select(
        *_SORT_COLUMNS
    )
    return sorted(map(tuple, bounds.collect()))


def _split_blocks_by_range(
    batches: Iterable[pa.RecordBatch], splitters: list[tuple]
) -> Iterator[pa.RecordBatch]:
    """Slice blocks by range, counting the entries that share the next range's first URL key."""
    for batch in batches:
        for row_idx in range(len(batch)):
            [block], slices = batch[row_idx : row_idx + 1].to_pylist(), []
            for range_idx, entries in groupby(
                block["entries"], lambda e: bisect(splitters, _sort_key(e))
            ):
                entries = list(entries)
                next_key = (
                    splitters[range_idx][0] if range_idx < len(splitters) else None
                )
                carry_count = sum(entry["url_key"] == next_key for entry in entries)
                slices.append(
                    {
                        **block,
                        "entries": entries,
                        "range": range_idx,
                        "carried": carry_count,
                    }
                )
            yield pa.RecordBatch.from_pylist(slices, _SLICE_SCHEMA)


def _compute_range_offsets(
    slices: DataFrame, splitters: list[tuple]
) -> list[tuple[int, str | None, int]]:
    """Return each range's start position, first URL key, and that key's count in earlier ranges."""
    range_totals = slices.groupBy("range").agg(
        F.sum(F.size("entries.offset")), F.sum("carried")
    )
    offsets = [(0, None, 0)]
    for (_, size, carry_count), (next_key, *_) in zip(
        sorted(range_totals.collect()), splitters
    ):
        position, key, prior_count = offsets[-1]
        offsets.append(
            (position + size, next_key, carry_count + prior_count * (key == next_key))
        )
    return offsets


def _number_entries(
    entries: Iterable[Entry], first_position: int, key: str | None, capture_count: int
) -> Iterator[Entry]:
    for position, entry in enumerate(entries, first_position):
        key, capture_count = entry["url_key"], 1 + capture_count * (
            entry["url_key"] == key
        )
        yield {**entry, "position": position, "capture_no": capture_count}


def _unpack_blocks(blocks: list[pa.ListScalar]) -> Iterator[Entry]:
    return (entry.as_py() for block in blocks for entry in block.values)


def _chunk_by_count(items: Iterable[Item], size: int) -> Iterator[list[Item]]:
    return map(list, chunk_by_size(items, lambda _: 1, size))
