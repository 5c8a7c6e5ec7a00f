"""The chosen pieces against all segmentations of short texts."""

from __future__ import annotations

import random

import pytest

from mailsift.llm.piece_tokenizer import Automaton, Pieces


def segmentations(text, ids, scores, unknown):
    """Score and ids of every way to write ``text``; a character outside the pieces is one unknown."""
    if not text:
        yield 0.0, []
        return
    for n in range(1, len(text) + 1):
        for score, rest in segmentations(text[n:], ids, scores, unknown) if text[:n] in ids else ():
            yield scores[ids[text[:n]]] + score, [ids[text[:n]], *rest]
    for score, rest in segmentations(text[1:], ids, scores, unknown):
        yield unknown + score, [*(1000 + b for b in text[0].encode()), *rest]


@pytest.mark.parametrize("seed", range(40))
def test_best_of_all_segmentations(seed):
    rng = random.Random(seed)
    texts = sorted({"".join(rng.choices("abé", k=rng.randint(1, 4))) for _ in range(12)})
    ids = {t: i for i, t in enumerate(texts)}
    scores = {i: -rng.uniform(1, 9) for i in ids.values()}
    automaton = Automaton(Pieces(dict(enumerate(texts)), scores, [1000 + b for b in range(256)]))
    for size in range(9):
        text = "".join(rng.choices("abéx", k=size))
        ways = list(segmentations(text, ids, scores, min(scores.values()) - 10))
        # The same pieces in another order score the same.
        best = max(score for score, _ in ways)
        assert automaton.encode(text) in [way for score, way in ways if score == pytest.approx(best, abs=1e-9)]
