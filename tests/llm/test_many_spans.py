"""Personal data in texts with very many spans, against comparing every span with every other."""

from __future__ import annotations

import numpy as np

from keysync.llm.personal_data import ADDED, KINDS, candidates, describe, find_spans, plain_spans, train_detector

TREES = train_detector(1500)


def compared_with_all(text: str) -> list[tuple[int, int, str]]:
    spans = plain_spans(text)
    found = candidates(text)
    total = TREES.total(np.array([describe(text, span) for span in found], dtype=float)) if found else np.zeros(0)
    for at in np.argsort(-total, kind="stable"):
        start, kind, end = found[at]
        if total[at] > TREES.threshold and all(end <= s or e <= start for s, _, e in spans):
            spans.append((start, kind + len(KINDS), end))
    return [(start, end, (KINDS + ADDED)[kind]) for start, kind, end in sorted(spans)]


def test_random_texts_give_the_same_spans():
    # All numbers, keys and addresses are made up for the test.
    draw = np.random.default_rng(3)
    parts = ["token=", "call ", "card ", "+49 ", " ", ", ", "a.b@c.de", "x (at) y.org", "10.0.0.1", "4111 1111 1111 1111", "key: "]
    for _ in range(300):
        pieces = [
            parts[k] if k < len(parts) else "".join(draw.choice(list("0123456789abcdef -."), draw.integers(3, 30)))
            for k in draw.integers(0, len(parts) + 5, 40)
        ]
        text = "".join(pieces)
        assert find_spans([text], TREES) == [compared_with_all(text)]


def test_a_text_full_of_spans():
    # Made-up keys, one a line.
    draw = np.random.default_rng(4)
    lines = ["password=" + "".join(row) for row in draw.choice(list("0123456789abcdef"), (50_000, 16))]
    found = find_spans(["\n".join(lines)], TREES)[0]
    assert len(found) > 25_000
    assert all(a[1] <= b[0] for a, b in zip(found, found[1:]))
