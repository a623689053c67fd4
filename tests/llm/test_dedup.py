"""Test exact and near-duplicate detection against brute-force reference implementations."""

import hashlib
import random
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql.functions import col, count, input_file_name

from tests.llm.corpus import documents, create_df, edge_case_rows, random_text, words
from tests.support.compare import to_multiset
from tieout.llm.exact_dedup import (
    BucketDirectory,
    HashIndex,
    DuplicateKeys,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tieout.llm.frames import BROADCAST_KEYS_SETTING
from tieout.llm.simhash import (
    compute_fingerprints,
    build_hamming_edges,
    find_near_duplicates,
    plan_segments,
)


def copies() -> list[tuple]:
    rng = random.Random(1)
    texts = [random_text(rng, 12) for _ in range(150)] + [
        "Case",
        "case",
        "case ",
        "é",
        "e\u0301",
    ]
    texts += rng.choices(texts, k=80) + ["a third of all rows"] * 120
    return [*enumerate(texts), *edge_case_rows(), (None, "Case")]


@pytest.mark.parametrize(("key_bits", "broadcast_keys"), [(64, 10**6), (6, 0)])
def test_exact_duplicate_grouping_handles_hash_collisions(
    spark, settings, tmp_path, key_bits, broadcast_keys
):
    settings(
        {
            BROADCAST_KEYS_SETTING: broadcast_keys,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    ids_by_text, expected = defaultdict(list), []
    for doc_id, text in copies():
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        canonical_id = max((n for n in ids if n is not None), default=None)
        expected += [
            (
                n,
                canonical_id,
                len(ids),
                n == canonical_id,
                hashlib.sha256(text.encode()).hexdigest(),
            )
            for n in ids
        ]
    actual_df = find_exact_duplicates(
        documents(spark, copies()), str(tmp_path), key_bits=key_bits, bucket_bytes=3000
    )
    assert to_multiset(actual_df.drop("text_hash")) == to_multiset(expected)

    index = HashIndex.open(spark, str(tmp_path))
    entries = index.entries.withColumns(
        {"owner": index.directory.bucket_of(col("key")), "file": input_file_name()}
    )
    entries = entries.collect()
    assert len(entries) == len(ids_by_text) and all(
        row.bucket == row.owner for row in entries
    )
    assert (
        len({row.file for row in entries}) == len({row.bucket for row in entries}) > 2
    )
    assert (max(row.chain for row in entries) > 0) == (key_bits == 6)


def test_skewed_join_key_is_salted_evenly(spark):
    keyed_df = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id < 1000, -1, id div 2) AS key"
    )
    key_sizes_df = (
        keyed_df.filter("key < 1000")
        .groupBy("key")
        .agg((100 * count("*")).alias("load"))
    )
    duplicate_keys = DuplicateKeys.of(key_sizes_df, lane_bytes=10_000)
    salt_counts = (
        duplicate_keys.rows_of(keyed_df).groupBy("key", "lane").count().collect()
    )
    assert duplicate_keys.hot.collect() == [(-1, 10)]
    assert (
        sum(row["count"] for row in salt_counts) == 2000
        and max(row["count"] for row in salt_counts) < 150
    )
    assert to_multiset(
        duplicate_keys.in_every_lane(duplicate_keys.keys)
    ) == to_multiset([(row.key, row.lane) for row in salt_counts])


def test_directory_doubles_and_only_overfull_buckets_split():
    assert BucketDirectory.grow([1, 1, 1, 1], capacity=4) == (0, [0])
    assert BucketDirectory.grow([1, 1, 1, 1, 1, 1, 3, 3], capacity=4) == (
        3,
        [0, 0, 0, 0, 1, 1, 2, 3],
    )
    assert BucketDirectory.grow([9, 0, 0, 0], capacity=4) == (2, [0, 1, 2, 2])


def test_exact_dedup_keeps_one_document_per_text(spark):
    docs = documents(spark, copies())
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.text or "" for row in deduplicated_df.collect()) == sorted(
        {text or "" for _, text in copies()}
    )


def simhash(text: str | None, shingle_size: int) -> int:
    tokens = (text or "").encode().lower().split()
    shingles = (
        [
            tokens[i : i + shingle_size]
            for i in range(max(len(tokens) - shingle_size + 1, 1))
        ]
        if tokens
        else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, edges) -> dict[int, frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def near_duplicate_groups(hashes: set[int], max_distance: int) -> dict[int, frozenset]:
    return connected_components(
        hashes,
        (
            (a, b)
            for a in hashes
            for b in hashes
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ),
    )


def test_near_duplicate_groups_match_pairwise_comparison(spark):
    rng = random.Random(2)
    texts = ["the same few words again"] * 60
    for _ in range(15):
        tokens = words(rng, 250)
        for _ in range(8):
            tokens[rng.randrange(len(tokens))] = "changed"
            texts.append(rng.choice([" ", "\n", " \t"]).join(tokens))
    rows = [*enumerate(texts), *edge_case_rows(5000)]
    fingerprints = [(doc_id, simhash(text, 4)) for doc_id, text in rows]
    groups = near_duplicate_groups({bits for _, bits in fingerprints}, 4)
    assert max(map(len, groups.values())) > 4
    expected = [
        (
            doc_id,
            f"{bits:016x}",
            min(
                (n for n, b in fingerprints if b in groups[bits] and n is not None),
                default=None,
            ),
        )
        for doc_id, bits in fingerprints
    ]
    assert to_multiset(
        find_near_duplicates(documents(spark, rows)).drop("text_hash")
    ) == to_multiset(expected)


def test_fingerprints_long_text_without_truncation(spark):
    text = random_text(random.Random(3), 140_000)
    assert compute_fingerprints(
        documents(spark, [(1, text)]), 2
    ).first().bits % 2**64 == simhash(text, 2)


@pytest.mark.parametrize(
    ("corpus_size", "distance", "cell_size"),
    [(10**3, 4, 8), (10**10, 4, 512), (10**3, 7, 512)],
)
def test_segment_plans_recover_connected_components_with_skewed_buckets(
    spark, corpus_size, distance, cell_size
):
    rng = random.Random(4)

    def flip_bits(bits: int, num_flips: int) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), num_flips))

    centres = [rng.getrandbits(64) for _ in range(300)]
    fingerprints = centres + [
        flip_bits(centre, distance + n % 2) for n, centre in enumerate(centres)
    ]
    fingerprints = {
        bits - 2**63
        for bits in fingerprints + [flip_bits(0, rng.randint(0, 6)) for _ in range(400)]
    }
    fingerprints_df = create_df(
        spark, [(bits,) for bits in fingerprints], "bits bigint"
    )
    edges = build_hamming_edges(
        fingerprints_df, plan_segments(corpus_size, distance), distance, cell_size
    ).collect()
    assert connected_components(fingerprints, edges) == near_duplicate_groups(
        fingerprints, distance
    )
    assert len(edges) < 5 * len(fingerprints)


def test_segments_widen_with_corpus_size_and_cover_hamming_distance():
    assert [len(plan_segments(size, 4)) for size in (10**3, 10**10)] == [3, 2]
    for distance in range(12):
        assert (
            sum(segment.radius + 1 for segment in plan_segments(10**6, distance))
            == distance + 1
        )
