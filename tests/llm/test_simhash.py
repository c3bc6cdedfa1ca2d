import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from starsift.llm.components import connected_components
from starsift.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_near_duplicate_pairs,
    simhash,
)
from tests.builders import table
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    get_physical_plan,
    prose,
)


def fingerprint_of(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 3]), 42)
        for i in range(max(len(words) - 2, 1))
        if words
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def min_reachable_nodes(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def test_near_duplicate_groups_match_brute_force(spark, like_a_cluster):
    rng = random.Random(1)
    words = prose(1, 600).split()
    texts = [*EDGE_CASE_TEXTS, "a b c d", "ONE", prose(2, 30_000)]
    for _ in range(40):
        words[rng.randrange(600)] = "changed"
        texts.append(" ".join(words))
    rng.shuffle(texts)
    fingerprints = list(map(fingerprint_of, texts))
    close_pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    roots = min_reachable_nodes(range(len(texts)), close_pairs)
    assert any(
        hamming_distance(fingerprints[doc_id], fingerprints[root]) > 2
        for doc_id, root in roots.items()
    )

    rows = collect_sorted_by_id(near_duplicate_groups(documents(spark, texts)))
    assert [
        (row["fingerprint"] % 2**64, row["component_id"]) for row in rows
    ] == list(zip(fingerprints, roots.values()))
    deduplicated_df = drop_near_duplicates(documents(spark, texts))
    assert [row["doc_id"] for row in collect_sorted_by_id(deduplicated_df)] == sorted(
        set(roots.values())
    )
    assert (
        "Exchange" not in get_physical_plan(deduplicated_df).partition("Aggregate")[0]
    )


def test_single_shingle_simhash_matches_spark_xxhash64(spark):
    result_df = (
        documents(spark, ["é b c"])
        .select("text", simhash("text").alias("own"))
        .selectExpr("own = xxhash64(text)")
    )
    assert result_df.first()[0]


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_pairs_are_within_max_distance_and_connect_all_near_duplicates(
    spark, max_distance
):
    rng = random.Random(max_distance)
    bits = [0, 1, 7, 8, 20, 31, 32, 40, 55, 61, 62, 63]
    fingerprints = {
        sum(1 << bit for bit in bits if rng.random() < 0.5) - 2**63 for _ in range(70)
    }
    pairs = collect_sorted_rows(
        find_near_duplicate_pairs(
            table(
                spark, "fingerprint bigint", [(value,) for value in fingerprints] * 2
            ),
            max_distance,
        )
    )
    close_pairs = [
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if hamming_distance(a, b) <= max_distance
    ]
    assert set(pairs) <= set(close_pairs) and len(set(pairs)) == len(pairs)
    assert min_reachable_nodes(fingerprints, pairs) == min_reachable_nodes(
        fingerprints, close_pairs
    )


def test_long_chain_and_star_each_form_one_component(spark):
    edges_df = (
        spark.range(1, 1_200)
        .filter("id != 600")
        .selectExpr("id AS a", "IF(id < 600, id - 1, 600) AS b")
    )
    sizes_df = (
        connected_components(edges_df)
        .groupBy("root")
        .agg({"node": "max", "*": "count"})
    )
    assert collect_sorted_rows(sizes_df, "max(node)", "count(1)") == [
        (599, 600),
        (1_199, 600),
    ]


def test_deduplication_handles_duplicate_rows_and_null_ids(spark):
    rows = [
        (5, "a"),
        (5, "a"),
        (5, "b"),
        (None, "b"),
        (None, "c"),
        (None, "c"),
        (None, "d"),
        (8, None),
        (9, ""),
    ]
    docs = table(spark, "doc_id bigint, text string", rows)
    assert collect_sorted_rows(drop_near_duplicates(docs)) == [
        (None, "c"),
        (None, "d"),
        (5, "a"),
        (5, "b"),
        (8, None),
    ]
    groups = collect_sorted_rows(near_duplicate_groups(docs), "doc_id", "component_id")
    assert groups == [(None, None)] * 3 + [(None, 5)] + [(5, 5)] * 3 + [(8, 8), (9, 8)]
