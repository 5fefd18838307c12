from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import create_map, lit

from cardwatch.llm import byte_index
from cardwatch.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import ascii_lower, documents, make_edge_case_rows, generate_text
from tests.support.tables import collect_multiset, make_df


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def compute_fingerprint(text):
    words = ascii_lower(text).split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    majority_bits = (
        2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64)
    )
    return to_signed_int64(
        sum(is_set << bit for bit, is_set in enumerate(majority_bits))
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints, max_bits):
    pairs = combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_bits]


def generate_near_duplicates():
    rng, texts = Random(0), []
    for seed in range(6):
        words = generate_text(seed, 400).split()
        for _ in range(12):
            texts += [" ".join(words)] * rng.choice([1, 1, 5])
            words[rng.randrange(400)] = "Edit"
    texts += [texts[0].upper(), "One", "one two", "ONE\ttwo", "one two three four"]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


def test_groups_match_brute_force_pairwise_comparison(spark, either_scale):
    rows = [
        (doc_id, compute_fingerprint(text))
        for doc_id, text in generate_near_duplicates()
    ]
    fingerprints = {fingerprint for _, fingerprint in rows}
    groups = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    assert max(map(len, groups.values())) > 3

    def get_min_doc_id(group):
        return min(
            (n for n, fingerprint in rows if fingerprint in group and n is not None),
            default=None,
        )

    expected = Counter(
        (doc_id, fingerprint, get_min_doc_id(groups[fingerprint]))
        for doc_id, fingerprint in rows
    )
    assert (
        collect_multiset(
            find_near_duplicate_groups(documents(spark, generate_near_duplicates()))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("max_bits", "slice_rows"), [(3, 2048), (3, 8), (1, 50), (5, 50), (7, 50)]
)
def test_links_preserve_components_for_any_bit_positions_and_bucket_slicing(
    spark, max_bits, slice_rows
):
    rng, fingerprints = Random(1), set()
    for num_variants in [2] * 150 + [200]:
        base_fingerprint = rng.getrandbits(64)
        bit_positions = range(64 if num_variants == 2 else 24)
        fingerprints.add(to_signed_int64(base_fingerprint))
        for _ in range(num_variants):
            flipped_bits = rng.sample(bit_positions, max_bits + rng.randrange(3))
            fingerprints.add(
                to_signed_int64(
                    base_fingerprint ^ sum(1 << bit for bit in flipped_bits)
                )
            )
    fingerprints_df = make_df(spark, "fingerprint LONG", zip(fingerprints))
    edges = link_similar_fingerprints(fingerprints_df, max_bits, slice_rows).collect()
    expected = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, max_bits)
    )
    assert find_connected_components(fingerprints, edges) == expected


def test_count_filter_returns_only_pairs_with_enough_matching_bytes(monkeypatch):
    monkeypatch.setattr(byte_index, "_TALLIES_AT_ONCE", 50)
    rows = np.random.default_rng(0).integers(2, size=(60, 8), dtype=np.uint8)
    zeros = np.zeros(60, np.int64)
    batches = byte_index.count_filter(zeros, zeros, rows.view(np.int64).ravel(), 5)
    expected = [
        (a, b) for a, b in combinations(range(60), 2) if (rows[a] == rows[b]).sum() >= 5
    ]
    assert [pair for batch in batches for pair in zip(*batch)] == expected


def test_keeps_one_unmodified_row_per_group(spark, either_scale):
    text = generate_text(0, 2000)
    rows = [
        (2, text),
        (1, f"{text} more"),
        (None, text),
        (1, f"{text} more"),
        *make_edge_case_rows(),
    ]
    blank_duplicates = {(901, ""), (None, None), make_edge_case_rows()[2]}
    expected_df = documents(
        spark, {(1, f"{text} more"), *make_edge_case_rows()} - blank_duplicates
    )
    assert collect_multiset(
        drop_near_duplicates(documents(spark, rows))
    ) == collect_multiset(expected_df)


def test_deduplicates_heavily_repeated_row_with_map_column(spark, either_scale):
    def make_tagged_df(rows):
        return documents(spark, rows).withColumn(
            "tags", create_map(lit("id"), "doc_id")
        )

    rows = [(doc_id, generate_text(doc_id, 50)) for doc_id in range(200)]
    deduplicated_df = drop_near_duplicates(make_tagged_df(rows + rows[:1] * 400))
    assert sorted(deduplicated_df.collect()) == sorted(make_tagged_df(rows).collect())
