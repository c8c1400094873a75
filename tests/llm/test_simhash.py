"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from sparkmarts.llm.queries import read_table, simhash_components
from sparkmarts.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    create_df,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import to_multiset


def reference_fingerprint(text: str | None) -> int:
    lowercase_text = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercase_text)
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes: set[int], edges) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_components_brute_force(
    nodes: set[int], max_distance: int = 3
) -> dict[int, frozenset[int]]:
    pairs = combinations(nodes, 2)
    return find_connected_components(
        nodes,
        (pair for pair in pairs if (pair[0] ^ pair[1]).bit_count() <= max_distance),
    )


def expected_components(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    components = find_components_brute_force(
        {fingerprint for _, fingerprint in doc_fingerprints}
    )
    sorted_by_id_desc = sorted(
        (pair for pair in doc_fingerprints if pair[0] is not None), reverse=True
    )
    min_doc_ids = {
        components[fingerprint]: doc_id for doc_id, fingerprint in sorted_by_id_desc
    }
    return [
        (doc_id, fingerprint, min_doc_ids.get(components[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    ]


def collect_unsigned_fingerprints(groups_df) -> list[tuple]:
    return [
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in groups_df.collect()
    ]


def test_query_matches_brute_force(spark, medium_data):
    expected = expected_components(
        read_table(spark, medium_data, "documents").collect()
    )
    assert any(doc_id != component for doc_id, _, component in expected)
    expected_hex = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in expected
    ]
    assert to_multiset(simhash_components(spark, medium_data)) == to_multiset(
        expected_hex
    )


def test_edge_case_rows_match_brute_force(spark):
    docs = add_conflicting_columns(create_df(spark, make_edge_case_documents()))
    assert to_multiset(
        collect_unsigned_fingerprints(find_near_duplicate_groups(docs))
    ) == to_multiset(expected_components(make_edge_case_documents()))


@pytest.mark.parametrize(("distance", "cell_size"), [(3, 512), (3, 40), (1, 8)])
def test_oversized_cells_preserve_connected_components(spark, distance, cell_size):
    rng = random.Random(distance)
    cluster_centres = [0, 2**64 - 1, rng.getrandbits(64)]
    nodes = {
        rng.choice(cluster_centres)
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        for _ in range(900)
    }
    signed_fingerprints = pa.table(
        {"fingerprint": np.array(list(nodes), np.uint64).view(np.int64)}
    )
    edges = link_fingerprints(
        spark.createDataFrame(signed_fingerprints), distance, cell_size
    ).collect()
    actual = find_connected_components(
        nodes, [(src % 2**64, dst % 2**64) for src, dst in edges]
    )
    assert actual == find_components_brute_force(nodes, distance)


def test_many_exact_and_near_duplicates_form_one_group(spark, as_if_large):
    text = generate_text("copied", 1_500)
    rows = [(n, text if n % 2 else f"{text} {generate_text(n, 2)}") for n in range(100)]
    rows += [(n, generate_text(n, 30)) for n in range(100, 200)]
    groups_df = find_near_duplicate_groups(create_df(spark, rows))
    assert to_multiset(collect_unsigned_fingerprints(groups_df)) == to_multiset(
        expected_components(rows)
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rows = [
        *make_edge_case_documents(),
        (20, generate_text("no id", 60).upper(), "en", "z", 1),
    ]
    docs = add_conflicting_columns(create_df(spark, rows), "stays", "keeper")
    # Texts without words form one group, as do duplicate rows. Non-null ids take precedence.
    expected_rows = [row for n, row in enumerate(rows) if n not in (1, 2, 7, 10, 12)]
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert to_multiset(result) == to_multiset(
        add_conflicting_columns(create_df(spark, expected_rows), "stays", "keeper")
    )
