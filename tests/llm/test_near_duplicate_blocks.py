"""Many texts that resemble one leader but not one another, compared in small blocks."""

from __future__ import annotations

import random

from leakwise.llm import near_duplicates
from test_corpus_operators import classes_by_all_pairs


def test_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    draw = random.Random(9)
    base = [f"w{draw.randrange(10**6)}" for _ in range(120)]
    texts = []
    for _ in range(40):
        words = list(base)
        for at in draw.sample(range(120), 2):
            words[at] = f"v{draw.randrange(10**6)}"
        # One more changed word makes a copy that is near this text, and often not near the others.
        texts.append(" ".join(words))
        words[draw.randrange(120)] = "x"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == classes_by_all_pairs(dict(enumerate(texts)))
    assert len(set(got.values())) > 1
