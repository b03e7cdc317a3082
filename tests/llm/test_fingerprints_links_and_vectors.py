"""SimHash components, token alignment and hard negatives against plain Python versions that compare everything."""

from __future__ import annotations

import collections
import math
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
import tokenizers
import xxhash
from pyspark.sql import functions as F

from leakwise.llm import token_alignment
from leakwise.llm.hard_negatives import mine_hard_negatives
from leakwise.llm.simhash_components import fuzzy_keys, simhash_components, spanning_links

WORDS = ["river", "Stone", "market", "letter", "winter", "garden", "silver", "Window", "bridge", "candle", "träume", "日本"]
ODD = [None, "", " \n\t ", "one", "A.", "two words", "x" * 5000, "a  b c\n\n  d ▁ é日 <|endoftext|>\n", "<s> 12 + 3\x00 = 15 ", "ab" * 900]


def made_up_texts():
    """Made-up documents: copies, texts that differ in a word, a long one, and odd ones."""
    draw = random.Random(11)
    base = [draw.choice(WORDS) + str(draw.randrange(99)) for _ in range(160)]
    texts = [" ".join(draw.choice(WORDS) for _ in range(draw.randrange(1, 60))) for _ in range(25)]
    for _ in range(60):
        words = list(base)
        for _ in range(draw.randrange(4)):
            words[draw.randrange(len(words))] = draw.choice(WORDS)
        texts.append(" ".join(words))
    return [*texts, " ".join(texts) * 4, texts[3], texts[3].upper(), *ODD]


def document_rows(texts):
    """Rows with a repeated one, one without an id, and columns that share names with results."""
    rows = [(i, text, "own", "own", 7) for i, text in enumerate(texts)]
    return [*rows, rows[3], (None, texts[5], None, None, None)]


DOCUMENTS = "doc_id long, text string, fingerprint string, groups string, n_best long"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(document_rows(made_up_texts()), DOCUMENTS).repartition(3)


def plain_fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(ids, found):
    """The smallest id that links lead to, by comparing all pairs."""
    known = np.array(found, np.uint64)
    left, smallest = set(range(len(ids))), {}
    while left:
        group, open_ = set(), [left.pop()]
        while open_:
            one = open_.pop()
            group.add(one)
            near = {i for i in np.flatnonzero(np.bitwise_count(known ^ known[one]) <= 3).tolist() if i in left}
            left -= near
            open_ += near
        smallest |= dict.fromkeys(group, min((ids[i] for i in group if ids[i] is not None), default=None))
    return [smallest[i] for i in range(len(ids))]


def test_simhash_components_match_all_pairs(spark, docs):
    rows = document_rows(made_up_texts())
    ids, found = [r[0] for r in rows], [plain_fingerprint(r[1]) for r in rows]
    want = collections.Counter(zip(ids, found, plain_components(ids, found)))
    got = collections.Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in simhash_components(docs).collect())
    assert got == want
    assert len({c for _, _, c in want}) < len(rows) - 20
    assert simhash_components(docs.limit(0)).count() == 0


def test_fingerprints_within_three_bits_share_a_key():
    draw = np.random.default_rng(2)
    one = draw.integers(0, 1 << 64, 20_000, np.uint64, endpoint=False)
    other = one.copy()
    for _ in range(3):
        other ^= np.uint64(1) << draw.integers(0, 64, len(other)).astype(np.uint64)
    keys, rows = fuzzy_keys(one.view(np.int64))
    known = set(zip(rows.tolist(), keys.tolist()))
    keys, rows = fuzzy_keys(other.view(np.int64))
    assert {i for i, key in zip(rows.tolist(), keys.tolist()) if (i, key) in known} == set(range(len(one)))


def test_links_span_fingerprints_that_differ_in_the_highest_bit():
    group = np.array([0, 1 << 63, 0b111, 1 << 63 | 0b11000, (1 << 64) - 1], np.uint64).view(np.int64)
    joined = {frozenset((a, b)) for a, b in spanning_links(group)}
    assert len(joined) == 3 and not any(-1 in pair for pair in joined)


def test_large_groups_are_compared_in_blocks(spark, docs, monkeypatch):
    import leakwise.llm.simhash_components as module

    want = sorted(map(str, simhash_components(docs).collect()))
    monkeypatch.setattr(module, "BLOCK", 4)
    assert sorted(map(str, simhash_components(docs).collect())) == want


def token_files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_alignment(texts):
    """Per text: tokens, groups, links, links with the highest count of their first id, summed counts, and the groups."""
    bpe_file, piece_file = token_files()
    bpe, pieces = tokenizers.Tokenizer.from_file(bpe_file), sentencepiece.SentencePieceProcessor(model_file=piece_file)
    bpe.encode_special_tokens = True
    surface = lambda i: bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
    found = []
    for text in texts:
        groups, a, b = [], [], []
        if text and "▁" not in text:
            a = bpe.encode(" " + text, add_special_tokens=False).ids
            b = pieces.encode(text)
            # In this vocabulary each character of an entry is one byte.
            ends_a = np.cumsum([len(bpe.id_to_token(i)) for i in a]).tolist()
            ends_b = np.cumsum([len(surface(i)) for i in b]).tolist()
            assert ends_a[-1] == ends_b[-1] == len(text.encode()) + 1
            i = j = 0
            for end in sorted({*ends_a} & {*ends_b}):
                to_i, to_j = ends_a.index(end, i) + 1, ends_b.index(end, j) + 1
                groups.append((a[i:to_i], b[j:to_j]))
                i, j = to_i, to_j
        found.append((len(a), len(b), groups))
    counts, best = collections.Counter(), collections.Counter()
    for _, _, groups in found:
        counts.update({(x, y) for a, b in groups for x in a for y in b})
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    out = []
    for n_a, n_b, groups in found:
        links = [(x, y) for a, b in groups for x in a for y in b]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        out.append((n_a, n_b, len(groups), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links), text))
    return out


def test_alignment_matches_all_links(docs, monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK", 50)
    rows = document_rows(made_up_texts())
    want = collections.Counter((r[0], *found) for r, found in zip(rows, plain_alignment([r[1] for r in rows])))
    aligned = token_alignment.with_link_counts(token_alignment.align(docs, *token_files()))
    columns = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
    assert collections.Counter(map(tuple, aligned.select(*columns).collect())) == want
    assert token_alignment.with_link_counts(token_alignment.align(docs.limit(0), *token_files())).count() == 0


def plain_negatives(vectors, step):
    """The results for anchors whose id `step` divides, by scoring all rows."""
    rows = {}
    for i, label, vector in vectors:
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * x) for x in vector])
            rows[i] = min(rows.get(i, row), row)
    size = max((len(v) for _, v in rows.values()), default=0)
    ids, labels = [*rows], np.array([label for label, _ in rows.values()])
    matrix = np.array([v + [0] * (size - len(v)) for _, v in rows.values()]).reshape(len(ids), size)
    out = set()
    for at, anchor in enumerate(ids):
        if anchor % step:
            continue
        scored = sorted((-s, i, k) for k, (i, s) in enumerate(zip(ids, (matrix @ matrix[at]).tolist())) if k != at)
        for p, positive, _ in [x for x in scored if labels[x[2]] == labels[at]][:5]:
            fits = [(i, -s) for s, i, k in scored if labels[k] != labels[at] and -30 * p <= -100 * s <= -90 * p]
            out |= {(anchor, positive, rank, i, -p, s) for rank, (i, s) in enumerate(fits[:10], 1)}
    return out


@pytest.mark.parametrize("block", [4096, 32])
def test_hard_negatives_match_scoring_all(spark, monkeypatch, block):
    import leakwise.llm.hard_negatives as module

    monkeypatch.setattr(module, "BLOCK", block)
    monkeypatch.setattr(module, "ANCHORS", 8)
    monkeypatch.setattr(module, "FIRST_DEPTH", 2)
    draw = np.random.default_rng(4)
    rows = [(i, int(draw.integers(4)), (draw.normal(size=3) + 1).tolist()) for i in range(400)]
    rows += [(400 + i, i % 3, [0.5, 0.5, 0.5]) for i in range(60)]  # Ties.
    rows += [(500, 1, None), (505, None, [1.0] * 3), (510, 1, [1.0, None, 1.0]), (515, 1, [math.nan, 1.0, 1.0]), (520, 2, [math.inf] * 3)]
    rows += [(525, 1, [0.0] * 3), (530, 1, [-4.0] * 3), (535, 2, [1.0]), (540, 9, [1.0] * 3), (None, 1, [1.0] * 3), rows[5], (10, 0, [2.0] * 3)]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, label int, embedding array<double>, score int")
    got = mine_hard_negatives(vectors, F.col("vec_id") % 5 == 0).collect()
    assert len(got) == len({*map(tuple, got)}) and {*map(tuple, got)} == plain_negatives(rows, 5)
    assert mine_hard_negatives(vectors.limit(0), F.lit(True)).count() == 0


def test_anchors_repeated_for_each_part_are_not_joined(spark):
    """Spark may broadcast one side of a join, and does not foresee how large the repeated anchors are."""
    import leakwise.llm.hard_negatives as module

    vectors = spark.range(20).selectExpr("id AS vec_id", "id % 2 AS label", "array(double(id)) AS vector", "0L AS window", "-900L AS low", "900L AS high")
    vectors = vectors.withColumn("windows", F.array(F.struct("window", "low", "high")))
    found = module._search(vectors, vectors, 20, 20, 1, 3, True)
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    # The scores of 3 are 3 times the other odd numbers up to 3.
    assert [(r.other_id, r.score) for r in found.where("anchor_id = 3").orderBy("rank").collect()] == [(1, 3)]

