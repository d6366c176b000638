"""The language model's seating against a sampler that seats one customer at a time."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourlake.llm import language_model
from hourlake.llm.seating import draw_tables


def seat(customers: int, opens: float, discount: float, draw: random.Random) -> int:
    tables = 0
    for seated in range(customers):
        tables += tables == 0 or draw.random() * (opens + seated - discount * tables) < opens
    return tables


@pytest.mark.parametrize("customers, opens, discount", [(1, 2.0, 0.5), (2, 0.3, 0.8), (30, 1.5, 0.5), (400, 0.2, 0.9), (400, 40.0, 0.1)])
def test_tables_follow_the_same_law(customers, opens, discount):
    draw = random.Random(31)
    plain = np.array([seat(customers, opens, discount, draw) for _ in range(4000)])
    ours = draw_tables(np.full(40_000, float(customers)), np.full(40_000, opens), discount, np.random.default_rng(1))
    error = plain.std() / math.sqrt(len(plain))
    assert abs(ours.mean() - plain.mean()) <= 4 * error and ours.std() == pytest.approx(plain.std(), rel=0.08, abs=1e-9)
    assert ours.min() >= 1 and ours.max() <= customers


def plain_scores(train: list[list[str]], asked: list[list[str]], burn_in: int, sweeps: int, seed: int) -> list[float]:
    """The same model with dictionaries and loops, averaged over the sweeps after the burn-in."""
    draw = random.Random(seed)
    pairs = Counter(pair for text in train for pair in zip(["<end>", *text], [*text, "<end>"]))
    words = sorted({word for pair in pairs for word in pair})

    def discount_of(counts: list) -> float:
        return language_model.share_of_one(counts.count(1), counts.count(2))

    tables = dict.fromkeys(pairs, 1)
    before = Counter(word for _, word in pairs)
    discount, root_discount = discount_of([*pairs.values()]), discount_of([*before.values()])
    at_root = dict.fromkeys(words, 1)
    sums = [[0.0] * (len(text) + 1) for text in asked]
    for sweep in range(sweeps + 1):
        after, n_after = Counter(), Counter()
        for pair, n in pairs.items():
            after[pair[0]] += tables[pair]
            n_after[pair[0]] += n
        new = (1 + root_discount * sum(at_root.values())) / (len(words) + 1)

        def root(word: str) -> float:
            own = before[word] - root_discount * at_root[word] if word in at_root else 0
            return (own + new) / (1 + sum(before.values()))

        if sweep > burn_in:
            for k, text in enumerate(asked):
                for j, pair in enumerate(zip(["<end>", *text], [*text, "<end>"])):
                    own = pairs[pair] - discount * tables.get(pair, 0)
                    sums[k][j] += (own + (1 + discount * after[pair[0]]) * root(pair[1])) / (1 + n_after[pair[0]]) / (sweeps - burn_in)
        tables = {pair: seat(n, (1 + discount * after[pair[0]]) * root(pair[1]), discount, draw) for pair, n in pairs.items()}
        before = Counter()
        for pair, taken in tables.items():
            before[pair[1]] += taken
        at_root = {word: seat(before[word], new, root_discount, draw) for word in words}
    return [sum(map(math.log10, text)) for text in sums]


def test_scores_equal_those_of_a_plain_sampler(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SWEEPS", 5)
    monkeypatch.setattr(language_model, "BURN_IN", 1)
    draw = random.Random(33)
    texts = [[f"w{int(draw.paretovariate(0.8)) % 30}" for _ in range(draw.randint(3, 25))] for _ in range(60)]
    asked = [*texts[:5], ["w1", "new", "w2"], []]
    rows = [(k, " ".join(text)) for k, text in enumerate([*texts, *asked])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r["doc_id"]: r["score"] for r in language_model.score_texts(docs, "doc_id", "text", F.col("doc_id") >= len(texts)).collect()}
    chains = np.array([plain_scores(texts, asked, 1, 5, seed) for seed in range(40)])
    for k, (wanted, spread) in enumerate(zip(chains.mean(0), chains.std(0))):
        assert got[len(texts) + k] == pytest.approx(wanted, abs=4 * spread)
