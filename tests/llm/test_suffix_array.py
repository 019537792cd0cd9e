"""How induced sorting proceeds; its result is compared with a plain sort beside the repeats."""

import numpy as np

from hiercast.llm import suffix_array as sa


def test_a_bucket_takes_all_it_gets_from_other_buckets_at_once(monkeypatch):
    text = np.random.default_rng(4).permutation(np.repeat(np.arange(60), 200))
    expected = sorted(range(len(text)), key=lambda i: text[i:i + 50].tolist())
    sorts, plain = [], np.argsort
    monkeypatch.setattr(np, "argsort", lambda *a, **k: sorts.append(1) or plain(*a, **k))
    assert sa.suffix_array(text).tolist() == expected
    assert len(sorts) < 60 * 20  # not one for each pair of symbols
