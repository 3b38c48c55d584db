"""Steady price levels against all possible splits."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchline.operators.price_levels import period_numbers
from pitchline.plans import queries


def cost_of(prices, cuts, penalty):
    parts = np.split(np.array(prices, float), cuts)
    return sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * len(parts)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(0, 30), min_size=1, max_size=9), st.sampled_from([0.0, 0.5, 2.0, 20.0, 200.0]))
def test_no_split_is_cheaper(prices, penalty):
    every = [(cost_of(prices, cuts, penalty), n + 1) for n in range(len(prices)) for cuts in itertools.combinations(range(1, len(prices)), n)]
    lowest = min(cost for cost, _ in every)
    numbers = period_numbers(np.array(prices, float), penalty)
    assert cost_of(prices, np.flatnonzero(np.diff(numbers)) + 1, penalty) == pytest.approx(lowest, abs=1e-6)
    assert numbers.max() == min(n for cost, n in every if cost <= lowest + 1e-6)
    assert numbers[0] == 1 and set(np.diff(numbers)) <= {0, 1}
