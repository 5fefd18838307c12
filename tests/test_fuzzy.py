from __future__ import annotations

from itertools import combinations
from random import Random

from cardwatch.operators import fuzzy
from tests.support.tables import collect_multiset, make_df

LETTERS = "абa\U0001f600"


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        previous_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            substitution_cost = previous_costs[j] + (left_char != right_char)
            costs.append(
                min(substitution_cost, previous_costs[j + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]


def add_typos(rng, text):
    for _ in range(rng.randrange(4)):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", *LETTERS])
            + text[position + rng.randrange(2) :]
        )
    return text


def test_similar_pairs_match_brute_force_comparison(spark, as_if_large, monkeypatch):
    """Cover string lengths on both sides of the threshold where the signature type changes."""
    monkeypatch.setattr(fuzzy, "_ROWS_PER_TILE", 3)
    rng = Random(0)
    base_texts = [
        "".join(rng.choices(LETTERS, k=length)) for length in (0, 2, 8, 31, 33, 35, 60)
    ]
    texts = [add_typos(rng, base_text) for base_text in base_texts for _ in range(24)]
    rows = [(row_id, row_id % 4 == 0, text) for row_id, text in enumerate(texts)]
    distances = (
        (left_id, right_id, edit_distance(left_text, right_text))
        for (left_id, left_block, left_text), (
            right_id,
            right_block,
            right_text,
        ) in combinations(rows, 2)
        if left_block == right_block
        and abs(len(left_text) - len(right_text)) <= fuzzy.MAX_EDITS
    )
    df = make_df(spark, "id INT, even BOOLEAN, name STRING", rows)
    pairs_df = fuzzy.find_similar_pairs(df, "id", ["even"], "name")
    expected = {pair: 1 for pair in distances if pair[2] <= fuzzy.MAX_EDITS}
    assert collect_multiset(pairs_df, "a.id", "b.id", "edits") == expected
