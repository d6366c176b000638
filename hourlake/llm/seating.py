"""Seating in a hierarchy of Pitman-Yor restaurants, for many words at once.

Every previous word has a restaurant of its own.  Customers are tokens, dishes
are words.  Whoever opens a table sends a customer to the root restaurant, from
which all others order; behind the root every word is equally likely.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class House:
    """What all words share: customers and tables of the root, the discounts
    of both levels and the number of words.  The methods take arrays or columns."""

    root_customers: float
    root_tables: float
    discount: float
    root_discount: float
    words: int
    strength: float = 1.0

    @property
    def new_root_table(self) -> float:
        """The weight of a new table at the root, for each word."""
        return (self.strength + self.root_discount * self.root_tables) / (self.words + 1)

    def fallback(self, customers, tables):
        """The probability that a new customer of a restaurant orders from the root."""
        return (self.strength + self.discount * tables) / (self.strength + customers)

    def root_probability(self, customers, tables):
        """The probability of a word at the root, by its customers and tables there."""
        return (customers - self.root_discount * tables + self.new_root_table) / (self.strength + self.root_customers)


def mixed(keys: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers, each turned into one that looks random (SplitMix64)."""
    keys = keys + np.uint64(0x9E3779B97F4A7C15)
    keys = (keys ^ keys >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ keys >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ keys >> np.uint64(31)


def keyed_tables(customers: np.ndarray, opens: np.ndarray, discount: float, keys: np.ndarray, seed: int) -> np.ndarray:
    """Like ``draw_tables``, but chance depends on each dish's key and the seed alone."""
    state = mixed(keys.view(np.uint64) ^ mixed(np.array([seed], np.uint64)))

    def uniform(rows: np.ndarray, step: int) -> np.ndarray:
        return (mixed(state[rows] + np.uint64(step)) >> np.uint64(11)) * 2.0**-53

    return seat_customers(customers, opens, discount, uniform)


def draw_tables(customers: np.ndarray, opens: np.ndarray, discount: float, draw: np.random.Generator) -> np.ndarray:
    """Tables that so many customers of a dish take; ``opens`` weighs a new table."""
    return seat_customers(customers, opens, discount, lambda rows, step: draw.random(len(rows)))


def seat_customers(
    customers: np.ndarray, opens: np.ndarray, discount: float, uniform: Callable[[np.ndarray, int], np.ndarray]
) -> np.ndarray:
    """Tables, from numbers in [0, 1) that ``uniform`` gives for dishes and a step.

    While no table is opened, each customer is less likely to open one than the
    last.  So the next who might is found by the chance of now, all before are
    passed over, and the chance at that seat, as a share of the first, decides.
    That is exact, and takes steps in proportion to tables, not to customers.
    """
    tables = np.minimum(customers, 1).astype(float)
    left = np.flatnonzero(customers > 1)
    seated, step = np.ones(len(left)), 0
    while len(left):
        weight, taken = opens[left], discount * tables[left]
        chance = weight / (weight + seated - taken)
        # Passed over are so many as fail before the first success; log1p of -chance is never zero.
        seated = seated + np.floor(np.log1p(-uniform(left, step)) / np.log1p(-chance))
        there = seated < customers[left]
        left, seated, weight, taken, chance = (x[there] for x in (left, seated, weight, taken, chance))
        tables[left] += uniform(left, step + 1) * chance < weight / (weight + seated - taken)
        seated += 1
        step += 2
    return tables
