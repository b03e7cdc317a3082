"""Stand-ins for personal data whose form leaves few others, or whose letters have no case."""

from __future__ import annotations

import re
import unicodedata

from leakwise.llm.surrogates import replace_personal_data, stand_ins


def test_addresses_without_case_get_stand_ins_of_their_script(spark):
    # Made up for the test.
    texts = ["write 李山@例子.中国 now", "write דוד@דואר.com now", "write سعيد@بريد.com now", "write _@-.com now", "write ν@ω.gr now"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in replace_personal_data(docs, "k").collect()}
    for i, text in enumerate(texts):
        old, new = text.split()[1], got[i].text.split()[1]
        assert got[i].n_entities == 1 and old != new
        script = lambda t: {unicodedata.name(c).split()[0] for c in re.findall(r"[^\W\d_]", t.rsplit(".", 1)[0])}
        assert script(old) == script(new) or i == 3


def test_more_addresses_than_their_form_allows(spark):
    # Made up for the test: 700 distinct addresses, of a form that has 676.
    letters = "abcdefghijklmnopqrstuvwxyz"
    addresses = [f"{a}@{b}.com" for a in letters for b in letters] + [f"é@{b}.com" for b in letters[:24]]
    found = stand_ins(spark.createDataFrame([(a,) for a in addresses], "entity string"), "k").collect()
    assert len(found) == len({r.stand_in for r in found}) == 700
    assert not {r.stand_in for r in found} & set(addresses)
