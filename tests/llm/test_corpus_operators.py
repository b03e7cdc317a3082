"""Corpus operators against brute force, round trips and held-out accuracy, on small made-up texts."""

from __future__ import annotations

import collections
import itertools
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from leakwise.llm import language_id, packing, paragraph_sketch, sentencepiece_codec
from leakwise.llm.language_model import score_documents
from leakwise.llm.line_quality import judge_documents
from leakwise.llm.near_duplicates import keep_one_of_each, near_duplicate_classes
from leakwise.llm.passage_dedup import drop_repeated_passages
from leakwise.llm.site_quality import host_of, section_of, site_quality, visible_text
from leakwise.llm.surrogates import replace_personal_data

SCHEMA = "doc_id long, text string, lang string, source string, n_removed string, offset string, n_entities string"
WORDS = ["river", "stone", "market", "letter", "winter", "garden", "silver", "window", "bridge", "candle", "träume", "été"]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sentence(draw, n):
    return " ".join(draw.choice(WORDS) + str(draw.randrange(90)) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, shared passages, a very long text and odd rows."""
    draw = random.Random(5)
    texts = ["\n".join(sentence(draw, 12) for _ in range(draw.randrange(1, 9))) for _ in range(30)]
    texts += [texts[3], texts[3], texts[4].replace("river", "sea", 1), texts[5] + "\n" + texts[6], " ".join(texts) * 3]
    texts += [None, "", " \n\t ", "one", "A.", "x" * 5000, "a  b c\n\n  d ▁ é日 <|endoftext|>\n", "12 + 3 = 15"]
    found = [(i, text, "en", f"s{i % 3}", "own", "own", "own") for i, text in enumerate(texts)]
    return [*found, (3, texts[3], "en", None, None, None, None), (None, texts[7], None, "s1", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def classes_by_all_pairs(texts):
    """The smallest id of each group of similar texts, from comparing every pair."""
    cells = {}
    for doc_id, text in texts.items():
        words = words_of(text)
        shingles = [tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))] if words else []
        cells[doc_id] = collections.Counter(shingles)
    label = {i: i for i in cells}
    for a, b in itertools.combinations(cells, 2):
        common = sum((cells[a] & cells[b]).values())
        if common and common >= 0.8 * sum((cells[a] | cells[b]).values()):
            low, high = sorted((label[a], label[b]))
            label = {i: low if of == high else of for i, of in label.items()}
    return label


def test_near_duplicates_match_all_pairs(docs, rows, none):
    label = classes_by_all_pairs({row[0]: row[1] for row in rows if row[0] is not None})
    found = near_duplicate_classes(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.class_id for r in found} == label | {None: None}
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(set(label.values()))
    assert near_duplicate_classes(none).count() == keep_one_of_each(none).count() == 0


def test_links_among_texts_that_only_resemble_a_leader_are_found(spark):
    """Made-up variants of one text, most of them too far from it, some of them near each other."""
    draw = random.Random(8)
    base = [draw.choice(WORDS) + str(draw.randrange(90)) for _ in range(140)]
    texts = [base]
    for _ in range(260):
        words = list(draw.choice(texts[-40:]) if draw.random() < 0.4 else base)
        for place in draw.sample(range(len(words)), draw.randrange(1, 8)):
            words[place : place + draw.randrange(2)] = [draw.choice(WORDS) + str(draw.randrange(90))]
        texts.append(words)
    draw.shuffle(texts)
    texts = {i: " ".join(words) for i, words in enumerate(texts)}
    label = classes_by_all_pairs(texts)
    sizes = collections.Counter(label.values())
    assert len(sizes) > 50 and sum(size > 1 for size in sizes.values()) > 5
    found = near_duplicate_classes(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == label


def test_repeated_passages_match_brute_force(docs, rows, none):
    n, owner = 20, {}
    texts = {i: words_of(t) for i, t, *_ in rows if i is not None}
    for i in sorted(texts):
        for at in range(len(texts[i]) - n + 1):
            owner.setdefault(tuple(texts[i][at : at + n]), i)
    found = {r.doc_id: r for r in drop_repeated_passages(docs, n).collect()}
    for i, words in texts.items():
        gone = [False] * len(words)
        for at in range(len(words) - n + 1):
            if owner[tuple(words[at : at + n])] < i:
                gone[at : at + n] = [True] * n
        assert words_of(found[i].text) == [w for w, g in zip(words, gone) if not g]
        assert found[i].n_removed == sum(gone)
    assert found[None].n_removed == 0 and found[0].offset == "own"
    assert drop_repeated_passages(none).count() == 0


def test_packing_holds_every_token_once(docs, rows, none):
    from tokenizers import Tokenizer

    bpe = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    bpe.encode_special_tokens = True
    want = collections.Counter()
    for i, text, *_ in rows:
        want[i, b"".join(t.to_bytes(4, "little") for t in [*bpe.encode(text or "", add_special_tokens=False).ids, 0])] += 1
    pieces = packing.pack(packing.token_pieces(docs, tokenizer("byte_bpe_50k.json"), 64).withColumn("offset", F.lit("x")), 64).collect()
    whole = {i: ids for i, ids in want if i not in (3, None)}
    for i, ids in whole.items():
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert b"".join(bytes(p.ids) for p in own) == ids and own[0].doc_tokens == len(ids) // 4
    sequences = collections.defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert sum(p.length for p in pieces) > 0.95 * 64 * len(sequences)
    assert packing.pack(packing.token_pieces(none, tokenizer("byte_bpe_50k.json"))).count() == 0


def test_packing_sorts_no_ids(spark):
    """Most pieces may have one length, so sorting their ids with them would fill a task's memory."""
    pieces = spark.createDataFrame([(i, 0, 3, b"abc") for i in range(9)], "doc_id long, start long, length long, ids binary")
    plan = packing.pack(pieces, 6)._jdf.queryExecution()
    plan = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(plan, "formatted")
    sorted_columns = re.findall(r"\) (?:Sort|Window)\b.*\nInput \[\d+\]: (.*)", plan)
    assert sorted_columns and not any("ids#" in columns for columns in sorted_columns)


def test_sentencepiece_round_trip_is_exact(docs, rows, none):
    model = tokenizer("piece_bpe_32k.model")
    decoded = sentencepiece_codec.decode(sentencepiece_codec.encode(docs, model), model).collect()
    assert sorted((r.doc_id or -1, r.text) for r in decoded) == sorted((i or -1, t or "") for i, t, *_ in rows)
    assert sentencepiece_codec.encode(none, model).count() == 0


def test_sentencepiece_ids_are_those_of_the_model(spark):
    from sentencepiece import SentencePieceProcessor

    path, draw = tokenizer("piece_bpe_32k.model"), random.Random(1)
    library = SentencePieceProcessor(model_file=path)
    texts = ["the other winter garden", "Straße, été!\n\n  two   blanks ", "=" * 300 + "-" * 77, " " * 333 + "end", "x日本" * 90]
    for letters in ("theandion", "aab", "inger s", "  \n a", "0123456789abcdef", "ABCxyz+/", "естонавл"):
        texts += ["".join(draw.choice(letters) for _ in range(draw.randrange(1, 400))) for _ in range(30)]
    table = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    for r in sentencepiece_codec.encode(table, path).collect():
        assert r.ids == library.encode(texts[r.doc_id])


def test_paragraph_likeness_equals_shared_paragraphs(spark):
    draw = random.Random(2)
    parts = [sentence(draw, 4) for _ in range(400)]
    pairs = []
    for size, changed in ((0, 0), (1, 1), (8, 1), (30, 12), (200, 150)):
        own = parts[:size]
        pairs.append((size, "\n".join(own), "\n".join(own[: size - changed] + parts[200 : 200 + changed])))
    table = spark.createDataFrame([*pairs, (-1, None, "a")], "size long, text string, other string")
    for r in paragraph_sketch.compare_versions(table, ["other"]).where("size >= 0").collect():
        a, b = (set(filter(None, t.split("\n"))) for t in next(p for p in pairs if p[0] == r["size"])[1:])
        assert r.other_likeness == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)
        assert (r.fingerprint == r.other_fingerprint) == (a == b)


def test_paragraph_likeness_of_odd_rows(spark):
    """A very long text, a repeated row, a null text, an empty table, and a column named as a new one."""
    long = [f"Line {i} of a very long text" for i in range(6000)]
    rows = [(1, "\n".join(long), "\n".join(long[2000:] + ["new"] * 5), "old"), (2, None, "", "old"), (3, "a\nb", "b\nc", "old")]
    table = spark.createDataFrame([*rows, rows[2]], "id long, text string, other string, fingerprint string")
    compared = paragraph_sketch.compare_versions(table, ["other"])
    assert compared.columns == ["id", "fingerprint", "other_fingerprint", "other_likeness"]
    found = sorted((r.id, round(r.other_likeness, 9)) for r in compared.collect())
    assert found == [(1, round(4000 / 6001, 9)), (2, 1.0), (3, round(1 / 3, 9)), (3, round(1 / 3, 9))]
    assert paragraph_sketch.compare_versions(table.limit(0), ["other"]).count() == 0


def test_next_text_goes_around(spark):
    table = spark.createDataFrame([(5, "five"), (900, "nine"), (-2, None)], "doc_id long, text string").repartition(3)
    found = {r.doc_id: r.next_text for r in paragraph_sketch.with_next_text(table).collect()}
    assert found == {900: "five", 5: "", -2: "nine"}


def test_next_text_over_many_ids(spark):
    draw = random.Random(9)
    ids = sorted(draw.sample(range(-3000, 3000), 700), reverse=True)
    # One id has several rows, and one row has no id.
    rows = [(i, f"text {i}") for i in ids] + [(ids[3], "a"), (ids[3], "zz"), (None, "lost")]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = [tuple(r) for r in paragraph_sketch.with_next_text(table).collect()]
    best = {i: max(text for j, text in rows if j == i) for i in ids}
    following = dict(zip(ids, ids[1:] + ids[:1]))
    want = [(i, text, best[following[i]] if i is not None else "") for i, text in rows]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert paragraph_sketch.with_next_text(table.limit(0)).count() == 0


def test_line_quality(spark, docs, none):
    draw = random.Random(4)
    good = "\n".join(sentence(draw, 9) for _ in range(12))
    cases = {
        1: good, 2: good + "\nAll rights reserved.", 3: "Home | News | Contact | Help | About\n" * 12, 4: "word " * 80,
        5: " ".join(f"WORD{i}!!" for i in range(80)), 6: None,
    }
    found = {r.doc_id: r for r in judge_documents(spark.createDataFrame([*cases.items()], "doc_id long, text string")).collect()}
    assert [i for i, r in found.items() if r.kept] == [1, 2]
    assert found[2].n_lost_words == 3 and found[4].n_repeat_words == 80 and found[3].n_dup_lines == 11
    assert judge_documents(docs).count() == docs.count() and judge_documents(none).count() == 0


def test_failed_lines_are_removed(spark):
    draw = random.Random(6)
    good, bad = [sentence(draw, 9) for _ in range(9)], ["Home | News | Help", "All rights reserved."]
    cases = [
        good, [*good, bad[1]], [bad[0], *good], [*bad, *good[:4], bad[0], "", *good[4:], bad[0]], bad, [*good, ""], ["", bad[0], *good], ["été"], [""],
    ]
    table = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in enumerate(cases)], "doc_id long, text string").coalesce(1)
    for r in judge_documents(table).collect():
        stay = [line for line in cases[r.doc_id] if line not in (*bad, "été")]
        assert r.cleaned == "\n".join(stay)
        assert r.n_lost_words == sum(len(words_of(line)) for line in cases[r.doc_id]) - len(words_of(r.cleaned))


def test_language_of_held_out_texts(spark, none):
    draw = random.Random(3)
    stems = {"en": ["the", "with", "water", "thing", "house"], "de": ["der", "schön", "wasser", "ung", "haus"], "fr": ["le", "où", "eau", "chose", "être"]}
    made = [(i, " ".join(draw.choice(stems[lang]) + draw.choice("aeiou") for _ in range(30)), lang) for i in range(150) for lang in [draw.choice([*stems])]]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string")
    model = language_id.train(table.where("doc_id < 100"))
    assert language_id.predict(table.where("doc_id >= 100"), model).where("lang != lang_pred or score > 1").count() == 0
    odd = spark.createDataFrame([(1, None), (2, "12 — 3!"), (3, "")], "score long, text string")
    assert {(r.lang_pred, r.score) for r in language_id.predict(odd, model).collect()} == {("und", 0.0)}
    assert language_id.predict(none, language_id.train(none)).count() == 0


def test_language_model_counts_and_gain(docs, rows, none):
    import math

    training = docs.where("doc_id % 2 = 0")
    tokens = {i: [*words_of((t or "").translate({c: c + 32 for c in range(65, 91)})), None] for i, t, *_ in rows}
    counts = collections.Counter(w for i, t in tokens.items() if i is not None and i % 2 == 0 for w in t)
    total, distinct = sum(counts.values()), len(counts)
    found = score_documents(docs, training).collect()
    assert len(found) == len(rows)
    for r in found:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own))
        assert r.score < 0
    assert score_documents(none, none).count() == 0


def test_personal_data_is_replaced_alike(spark, docs, rows, none):
    # Made-up people, numbers and secrets.
    text = "Mrs. Anna Smith (anna@mail.test, +1 (499) 555-6503, 10.2.3.4) paid 4111 1111 1111 1111; order 1234567890123456."
    table = spark.createDataFrame([(1, text), (2, "Ask anna@mail.test or Mr. Smith"), (3, None), (4, "clean")], "doc_id long, text string")
    found = {r.doc_id: r for r in replace_personal_data(table, "key").collect()}
    for private in ("Anna", "Smith", "anna@mail", "555-6503", "10.2.3.4", "4111 1111"):
        assert private not in found[1].text + found[2].text
    assert "order 1234567890123456" in found[1].text and found[1].text.startswith("Mrs. ") and found[1].n_entities == 5
    email = re.search(r"\((\S+@\S+)\,", found[1].text)[1]
    assert email in found[2].text and found[1].text.split()[2] == found[2].text.split()[-1]
    assert (found[3].text, found[4].text, found[4].n_entities) == (None, "clean", 0)
    assert replace_personal_data(docs, "key").count() == len(rows) and replace_personal_data(none, "key").count() == 0


def test_phones_and_accounts_of_many_countries_are_replaced(spark):
    # Made-up numbers.
    numbers = [
        "(212) 555-0143", "212-555-0143", "1-800-555-0143", "030 12345678", "0171/1234567", "01 42 68 53 00", "020 7946 0958",
        "+33 1 42 68 53 00", "+49 (0)30 12345678", "0049 30 12345678", "DE89370400440532013000", "DE89 3704 0044 0532 0130 00",
        "GB29NWBK60161331926819", "FR1420041010050500013M02606", "NO9386011117947", "BE68 5390 0754 7034",
    ]
    others = ["01.02.2024 10:30", "2024-01-02 03:04", "978-3-16-148410-0", "1 234 567"]
    table = spark.createDataFrame([(i, f"To {n} EUR.") for i, n in enumerate(numbers + others)], "doc_id long, text string")
    for r in replace_personal_data(table, "key").collect():
        number = (numbers + others)[r.doc_id]
        assert r.text.startswith("To ") and r.text.endswith(" EUR.") and len(r.text) == len(number) + 8
        assert (r.n_entities, number in r.text) == ((1, False) if r.doc_id < len(numbers) else (0, True))
        assert r.doc_id >= len(numbers) or number[-4:] not in r.text


def test_further_mentions_of_a_name_get_the_same_stand_in(spark):
    # Made-up people.
    texts = [
        "John Smith came. Mr. John Smith left; Smith's car, Mr. Smith and John stayed. Smithson too.",
        "Dr. Smith, Prof. Dr. Weber, M. Dupont et Frau Dr. Li. Li: Dupont?", "Smith and John are no titled names here.",
    ]
    table = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r for r in replace_personal_data(table, "key").collect()}
    john, smith = re.match(r"(\w+) (\w+) came", found[0].text).groups()
    assert not {john, smith} & {"John", "Smith"}
    assert found[0].text == re.sub(r"\bSmith\b", smith, re.sub(r"\bJohn\b", john, texts[0])) and found[0].n_entities == 5
    match = re.fullmatch(r"Dr\. (\w+), Prof\. Dr\. (\w+), M\. (\w+) et Frau Dr\. (\w+)\. (\w+): (\w+)\?", found[1].text)
    assert match[1] == smith and match[4] == match[5] and match[3] == match[6]
    assert not {"Weber", "Dupont", "Li"} & {*match.groups()} and found[2].text == texts[2]


def test_site_quality_shrinks_small_sites(spark, none):
    good = "The old bridge crosses a quiet river near the market town. " * 3
    made = [(i, good if i % 4 or i < 40 else "x### | y&&& | z$$$ " * 9, "a" if i < 40 else "b" if i < 199 else "tiny", "en") for i in range(200)]
    table = spark.createDataFrame(made, "doc_id long, text string, source string, lang string")
    labels = table.select("doc_id", (~F.col("text").contains("|")).cast("long").alias("quality")).where("doc_id % 2 = 0")
    found = site_quality(table, labels, F.col("source"), F.col("lang")).join(table, "doc_id").collect()
    assert all(r.kept == ("|" not in r.text) for r in found) and len(found) == 200
    rates = {r.source: r.site_rate for r in found}
    assert rates["b"] < rates["tiny"] < rates["a"]
    assert site_quality(none, labels, F.col("source"), F.col("lang")).count() == 0


def test_pages_are_rated_by_host_and_folder(spark):
    """Page texts and addresses made up for the test, some of them broken."""
    good, bad = "The old bridge crosses a quiet river near the market town. " * 3, "x### | y&&& | z$$$ " * 9
    taught = spark.createDataFrame([(i, good if i % 2 else bad) for i in range(60)], "doc_id long, text string")
    labels = taught.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    urls = ["https://Good.example.org/news/1.html", "https://bad.example.org/ads/1.html", "https://new.example.org/x", "http://[broken", None]
    pages = [(n * 100 + i, url, f"<script>var t='</p>';</script><p>{bad if n == 1 else good}</p>") for n, url in enumerate(urls) for i in range(40 if n < 2 else 1)]
    pages = spark.createDataFrame([*pages, (900, urls[0], None)], "doc_id long, url string, html string")
    url, text = F.col("url"), visible_text(F.col("html"))
    assert pages.select(text.alias("t")).first().t == good.strip()
    assert [tuple(r) for r in spark.createDataFrame([(u,) for u in urls], "url string").select(host_of(url), section_of(url)).collect()] == [
        ("good.example.org", "/news"), ("bad.example.org", "/ads"), ("new.example.org", ""), (None, None), (None, None)
    ]
    found = {r.doc_id: r for r in site_quality(pages.withColumn("text", text), labels, host_of(url), section_of(url), labelled=taught).collect()}
    assert len(found) == 84 and all(found[i].kept for i in (0, 39, 200)) and not any(found[i].kept for i in range(100, 140))
    assert found[100].site_rate < found[200].site_rate < found[0].site_rate


def test_pipeline_keeps_documents_without_labels(spark, docs):
    import corpus_pipeline

    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, unlabelled, "")
    assert kept.columns == docs.columns
    assert kept.count() == docs.where(F.col("text").rlike(r"\p{L}")).count() > 30


def test_pipeline_keeps_clean_documents(spark, small_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, small_dir).schema.names == docs.columns
    assert corpus_pipeline.run(spark, small_dir).select("doc_id").distinct().count() > 150
