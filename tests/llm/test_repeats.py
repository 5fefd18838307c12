from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import lit

from cardwatch.llm import corpus, repeats
from cardwatch.llm.repeats import cut_repeats, find_repeats, remove_repeats
from cardwatch.session import session_settings
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support.plans import NO_BROADCAST_OR_COALESCE_CONF, get_query_plan
from tests.support.tables import collect_multiset


def remove_repeats_brute_force(rows, ngram_size):
    """Check every n-gram and return a multiset of (ID, word count, removed count, kept words)."""
    ranked_docs = [
        (float("inf") if n is None else n, (text or "").encode().split())
        for n, text in rows
    ]
    min_rank_by_ngram = {}
    for rank, words in sorted(ranked_docs):
        for start in range(len(words) - ngram_size + 1):
            min_rank_by_ngram.setdefault(tuple(words[start : start + ngram_size]), rank)
    expected = Counter()
    for (doc_id, _), (rank, words) in zip(rows, ranked_docs):
        starts = range(len(words) - ngram_size + 1)
        repeat_starts = (
            start
            for start in starts
            if min_rank_by_ngram[tuple(words[start : start + ngram_size])] < rank
        )
        removed_positions = {
            pos for start in repeat_starts for pos in range(start, start + ngram_size)
        }
        kept_words = tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        expected[doc_id, len(words), len(removed_positions), kept_words] += 1
    return expected


def collect_results(result_df):
    return Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            tuple((row.text or "").encode().split()),
        )
        for row in result_df.collect()
    )


def generate_overlapping_texts(seed):
    """Generate overlapping texts. Those with a two-word vocabulary share anchors but rarely full n-grams."""
    rng = Random(seed)
    sources = [generate_text(n, 400).split() for n in range(3)] + [
        ["la"] * 60,
        ["la", "di"] * 40,
    ]
    texts = [" ".join(rng.choices("ab", k=150)) for _ in range(25)]
    for _ in range(60):
        words = []
        for source in rng.choices(sources, k=rng.randint(1, 4)):
            start = rng.randrange(len(source))
            words += source[start : start + rng.choice([7, 12, 13, 14, 30, 300])]
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    texts += [texts[-1]] * 40
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (None, texts[0]),
        (3, texts[70]),
        (2000, make_edge_case_rows()[3][1][500:]),
    ]


def test_removes_exactly_the_ngrams_seen_in_earlier_documents(spark, either_scale):
    rows = generate_overlapping_texts(0) + make_edge_case_rows()
    assert collect_results(
        cut_repeats(documents(spark, rows))
    ) == remove_repeats_brute_force(rows, 13)


@pytest.mark.parametrize(
    ("min_words", "seed_words"), [(1, 1), (5, 1), (50, 9), (150, 200)]
)
def test_matches_brute_force_for_custom_ngram_sizes(spark, min_words, seed_words):
    rows = generate_overlapping_texts(1)
    result_df = cut_repeats(documents(spark, rows), min_words, seed_words)
    assert collect_results(result_df) == remove_repeats_brute_force(rows, min_words)


def test_finds_maximal_repeated_span_and_its_source(spark):
    passage = " ".join(f"w{n}" for n in range(500))
    rows = [
        (1, f"a b c {passage} d"),
        (2, f"e {passage} f"),
        (3, passage[:37]),
        (4, "x " * 99),
    ]
    assert collect_multiset(find_repeats(documents(spark, rows))) == {
        (2, 1, 501, 1, 3): 1
    }


@pytest.mark.parametrize("copies", [1, 1000])
def test_block_shuffle_is_reused_for_both_sides_of_pairs(spark, monkeypatch, copies):
    plans = {}
    original_store_step = repeats.store_step

    def store_step_spy(df, purpose):
        plans[purpose] = get_query_plan(df)
        return original_store_step(df, purpose)

    monkeypatch.setattr(repeats, "store_step", store_step_spy)
    monkeypatch.setattr(corpus, "_MIN_HOT_ROWS", 1)
    with session_settings(
        spark, NO_BROADCAST_OR_COALESCE_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        repeats_df = find_repeats(
            documents(spark, enumerate([generate_text(0, 20)] * copies))
        )
    assert repeats_df.where("source_id = 0 AND end - start = 20").count() == copies - 1
    assert "ReusedExchange" in plans["extensions"]
    assert ("BroadcastHashJoin" in plans["extensions"]) == (copies > 1)


def test_remove_repeats_preserves_other_columns_and_unique_texts_and_drops_emptied_rows(
    spark,
):
    passage = generate_text(0, 20)
    rows = [
        (1, f" {passage}\n"),
        (2, f"é\n\nb {passage}\nc\td"),
        (3, passage),
        (4, None),
        (5, " "),
    ]
    docs_df = documents(spark, rows).withColumn("n_chars", lit(-1))
    deduplicated_df = remove_repeats(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert set(
        collect_multiset(deduplicated_df, "doc_id", "text", "n_chars", "cut")
    ) == {
        (1, f" {passage}\n", -1, "cut"),
        (2, "é\n\nb c\td", 8, "cut"),
        (4, None, -1, "cut"),
        (5, " ", -1, "cut"),
    }
