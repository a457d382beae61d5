"""Personal data spans against plain regular expressions, added spans and masking."""

from __future__ import annotations

import hashlib
import random
import re

from tests.llm.helpers import documents, saved
from tremor.llm.personal import document_personal, find_personal, luhn, mask

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
            "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def base(text):
    spans = [(m.start(), rank, kind, m.end()) for rank, (kind, p) in enumerate(PLAIN.items())
             for m in re.finditer(p, text or "") if valid(kind, m[0])]
    return [f"{k}:{s}:{e}" for s, _, k, e in sorted(spans)]


# Made-up personal data for the test.
TEXTS = [
    "é🙂 write to a.b+c@mail.example.com, or @x.y a@b a@b.c@d.e.f 1.2.3.4.5.6.7.8",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112, ip 10.0.0.256 10.000.0.1 +1 (229) 555-4838",
    "+49 30 1234567890123 +1 +44 20 7946 0958.", None, "", "1" * 5000, "x@" * 500 + "a@b.co",
    "write to jo (at) mail (dot) com or call (229) 555-4838, order 229-555-4838",
]


def test_fixed_spans_match_plain_patterns(spark, scratch_dir):
    rng = random.Random(4)
    noise = ["".join(rng.choice("0123456789.+-@ ()ab%") for _ in range(300)) for _ in range(200)]
    rows = list(enumerate(TEXTS + noise)) + [(0, TEXTS[0]), (None, TEXTS[1])]
    got = document_personal(spark, saved(documents(spark, rows), scratch_dir)).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        want = base(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert set(want) <= set(r.spans.split(","))
        assert r.n_card == sum(s.startswith("card") for s in want)


def test_supported_proposals_are_added_and_masked(spark):
    rows = [(i, f"please call ({i}29) 555-4838 or mail a{i}@mail.com") for i in range(2, 9)]
    docs = documents(spark, rows)
    got = mask(find_personal(docs, *docs.columns)).select(*docs.columns).collect()
    assert {r.text for r in got} == {"please call <phone> or mail <email>"}
    assert find_personal(docs.limit(0), *docs.columns).count() == 0
