from __future__ import annotations

import re
from collections import Counter
from random import Random

import pytest

from cardwatch.llm.decontamination import measure_contamination, drop_contaminated
from tests.llm.support import ascii_lower, documents, make_edge_case_rows, generate_text
from tests.support.plans import get_query_plan
from tests.support.tables import collect_multiset, make_df


def make_benchmark_df(spark, items):
    return make_df(spark, "item_id LONG, text STRING", items)


def split_words(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_contamination_brute_force(rows, items, window):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split_words(text)
        size = min(window, len(words))
        for start in range(len(words) - size + 1 if words else 0):
            item_ids_by_ngram.setdefault(tuple(words[start : start + size]), set()).add(
                item_id
            )
    expected = Counter()
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - size + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= ids - {None}
        expected[
            doc_id,
            len(words),
            len(hit_positions),
            tuple(sorted(hit_positions)),
            tuple(sorted(matched_ids)),
        ] += 1
    return expected


def collect_results(result_df):
    def expand_spans(spans):
        assert all(left.end < right.start for left, right in zip(spans, spans[1:]))
        return tuple(position for span in spans for position in range(*span))

    return Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            expand_spans(row.spans),
            tuple(row.item_ids),
        )
        for row in result_df.collect()
    )


def generate_contaminated_corpus(seed):
    """Generate documents and benchmark items, including items of every short length.

    Documents quote the items in full, in part or with an inserted word.
    """
    rng = Random(seed)
    texts = [generate_text(f"item {n}", n) for n in (*range(13), 30, 60)]
    texts += [
        "la " * 15,
        " ".join(rng.choices("ab", k=80)),
        "Émile ΣΊΣΥΦΟΣ",
        None,
        "?!",
    ]
    items = [
        *enumerate(texts),
        (3, texts[3]),
        (100, texts[14]),
        (None, generate_text("no id", 40)[:90]),
    ]
    rows = [(50, "ÉMILE, ΣΊΣΥΦΟΣ"), (51, "émile σίσυφος")]
    for doc_id in range(120):
        words = (rng.choice(texts) or "").split()
        quoted = words[rng.choice([0, 0, 1, 7]) :][: rng.choice([9, 10, 11, 99, 99])]
        if rng.random() < 0.3:
            quoted.insert(len(quoted) // 2, "slip")
        quotation = rng.choice([" ", ", ", "\n--"]).join(quoted).upper()
        padding = (
            generate_text((doc_id, side), rng.choice([0, 1, 25])) for side in "ab"
        )
        rows.append((doc_id, f" {quotation} ".join(padding)))
    rows += [(200 + n, " ".join(rng.choices("ab", k=200))) for n in range(10)]
    return rows, items


def test_contamination_matches_brute_force(spark, either_scale):
    rows, items = generate_contaminated_corpus(0)
    rows += make_edge_case_rows()
    result_df = measure_contamination(
        documents(spark, rows), make_benchmark_df(spark, items)
    )
    assert collect_results(result_df) == find_contamination_brute_force(rows, items, 10)


@pytest.mark.parametrize(("window", "gram"), [(1, 1), (13, 2), (5, 9)])
def test_custom_window_and_ngram_sizes_match_brute_force(spark, window, gram):
    rows, items = generate_contaminated_corpus(1)
    result_df = measure_contamination(
        documents(spark, rows), make_benchmark_df(spark, items), window, gram
    )
    assert collect_results(result_df) == find_contamination_brute_force(
        rows, items, window
    )


def test_filter_preserves_clean_rows_without_python_udfs_or_shuffle(spark):
    item = generate_text("item", 20)
    docs = documents(
        spark, [*make_edge_case_rows(), (1, f"See: {item}."), (906, item), (None, item)]
    )
    benchmark = make_benchmark_df(spark, [(1, item)])
    clean_df = drop_contaminated(docs, benchmark)
    assert collect_multiset(clean_df) == collect_multiset(
        documents(spark, make_edge_case_rows())
    )
    assert "Exchange hashpartitioning" not in get_query_plan(clean_df)
    assert not re.search(
        "Python|Pandas|MapInArrow",
        get_query_plan(measure_contamination(docs, benchmark)),
    )


def test_empty_benchmark_reports_no_contamination(spark):
    result_df = measure_contamination(
        documents(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert collect_results(result_df) == {(1, 2, 0, (), ()): 1}
