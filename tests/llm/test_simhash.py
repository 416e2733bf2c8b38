import random
import re
from itertools import combinations

import pytest
import xxhash

from tallymill.llm import queries
from tallymill.llm.components import with_component_roots
from tallymill.llm.documents import key_columns, select_by_doc_key
from tallymill.llm.simhash import (
    build_bucket_masks,
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicates,
)
from tallymill.sources.scratch import materialize
from tests.llm.corpus import edge_case_texts, find_connected_components
from tests.support import assert_same_rows, physical_plan, collect_rows


def fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_cluster_roots(fingerprints, max_distance):
    pairs = combinations(range(len(fingerprints)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return find_connected_components(len(fingerprints), edges)


def brute_force(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    fingerprints = [fingerprint(text) for _, text in rows]
    roots = find_cluster_roots(fingerprints, 4)
    return [
        (row[0], simhash, rows[root][0])
        for row, simhash, root in zip(rows, fingerprints, roots)
    ]


def test_query_matches_brute_force(spark, small_dir, small_texts):
    expected = [
        (doc_id, f"{simhash:016x}", root)
        for doc_id, simhash, root in brute_force(small_texts)
    ]
    assert_same_rows(queries.simhash_duplicates(spark, small_dir), expected)


def test_edge_case_rows_match_brute_force(awkward):
    actual = [
        (doc_id, simhash % 2**64, root)
        for doc_id, simhash, root in collect_rows(near_duplicates(awkward))
    ]
    assert_same_rows(actual, brute_force(edge_case_texts()))


def test_deduplication_keeps_one_row_per_component(awkward):
    deduplicated_df = drop_near_duplicates(awkward)
    assert deduplicated_df.columns == awkward.columns
    expected_ids = [1, 4, 5, 6, 7, 8, 9, 10, 12, 12, None, None, -13, 14]
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids]
    )


def test_select_by_doc_key_shuffles_each_side_once(awkward, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs_df = materialize(awkward)
    selected_df = select_by_doc_key(
        docs_df, materialize(docs_df.select(*key_columns()).distinct())
    )
    assert physical_plan(selected_df).count("Exchange") == 2
    assert_same_rows(selected_df, docs_df.distinct())


@pytest.mark.parametrize("reach", [0, 4])
def test_splitting_skewed_bucket_preserves_components(frame, reach):
    rng = random.Random(reach)
    skewed_fingerprints = {
        sum(1 << bit for bit in rng.sample(range(40), 5)) - 2**63 for _ in range(500)
    }
    fingerprints = sorted(
        skewed_fingerprints | {rng.getrandbits(63) for _ in range(200)}
    )
    nodes_df = frame([(simhash,) for simhash in fingerprints], "node long")
    edges = collect_rows(build_fingerprint_edges(nodes_df, reach, block_rows=32))
    actual = find_connected_components(
        len(fingerprints), [map(fingerprints.index, edge) for edge in edges]
    )
    assert actual == find_cluster_roots(fingerprints, reach)


@pytest.mark.parametrize("count", [10, 10**8, 10**10, 10**13])
def test_near_duplicates_share_a_bucket_across_corpus_sizes(count):
    masks = build_bucket_masks(count, 4)
    rng = random.Random(0)
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(differing_bits & mask == 0 for mask in masks)


def test_connected_components_of_chain_and_star_without_broadcast(frame, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    chain = random.Random(0).sample(range(24), 24)
    edges = [*zip(chain, chain[1:]), *((299, leaf) for leaf in range(30, 300))]
    nodes_df = frame([(node,) for node in range(300)], "node long")
    components_df = with_component_roots(
        nodes_df, frame(edges, "node long, other long")
    )
    assert_same_rows(
        components_df, list(enumerate(find_connected_components(300, edges)))
    )


def test_empty_input(no_documents):
    assert collect_rows(near_duplicates(no_documents)) == []
