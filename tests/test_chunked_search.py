"""The chunked split search used for very large nodes gives exactly the plain window's candidates."""

from __future__ import annotations

import random

from canopy.operators import splits
from tests.helpers import labelled


def test_chunked_equals_plain(spark):
    rnd = random.Random(5)
    # Values across several magnitudes and both signs, with ties and zeros, so they span many chunks.
    xs = [(rnd.choice([0.0, -1.0, 1.0]) * rnd.choice([0.001, 0.5, 3.0, 250.0, 1e6]) * rnd.randint(0, 4), rnd.randint(-3, 3)) for _ in range(300)]
    ys = [rnd.randrange(3) for _ in range(300)]
    long, nodes = splits.root_inputs(labelled(spark, xs, ys), 1)
    cols = ["dataset", "feature", "value", "next_value", "n_left", "n_right", "gain"]
    plain = {tuple(r) for r in splits.split_candidates(long, ["dataset"], nodes, chunked=False).select(*cols).collect()}
    chunked = {tuple(r) for r in splits.split_candidates(long, ["dataset"], nodes, chunked=True).select(*cols).collect()}
    assert plain == chunked and len(plain) > 10
