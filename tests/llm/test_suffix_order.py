"""Sorting suffixes group by group, a limited number at a time."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from postlens.llm.suffixdedup import SuffixOrder
from postlens.llm.textbytes import Powers


@pytest.mark.parametrize("together", [1, 7, 50, 1 << 16])
def test_repeated_suffixes_equal_brute_force(monkeypatch, together):
    monkeypatch.setattr(SuffixOrder, "TOGETHER", together)
    rng, length = np.random.default_rng(together), 5
    for groups in range(1, 20):
        data = rng.integers(97, 100, int(rng.integers(length, 400)), dtype=np.uint8)
        at = np.arange(len(data) - length + 1)
        group = rng.integers(0, groups, len(at))
        passages = [(int(g), data[a:a + length].tobytes()) for a, g in zip(at, group)]
        counts = Counter(passages)
        found = SuffixOrder(data, Powers(), length).repeated(at, group)
        assert found.tolist() == [a for a, passage in enumerate(passages) if counts[passage] > 1]


def test_no_suffixes_repeat_nothing():
    none = np.zeros(0, dtype=np.int64)
    assert not len(SuffixOrder(np.zeros(9, dtype=np.uint8), Powers(), 5).repeated(none, none))
