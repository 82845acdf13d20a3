"""Personal data in texts with many matches, against plain searches (all data is made up for the test)."""

from __future__ import annotations

import hashlib
import random
import re

from tickerlake.llm.personal_data import PART, personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, match):
    digits = [int(c) for c in match if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [d if n % 2 == 0 else sum(divmod(2 * d, 10)) for n, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_all_base_spans_of_texts_with_many_matches(spark):
    draw = random.Random(5)
    pieces = ["ann@example.org", "b.c@d-e.example.com", "@", "10.0.0.1", "10.0.0.256", "1.2.3.4.5", "4539 1488 0343 6467", "4539-1488-0343-6468",
              "0000 0000 0000 0000", "+1 (555) 010-0100", "+1 23", "+44 20 7946 0958 0000 11", "é", "漢字", "😀", "\n", "call", "7", "-", ". "]
    texts = [draw.choice(["", " ", ", "]).join(draw.choices(pieces, k=size)) for size in [0, 1, *range(2, 40), 12 * PART, 40 * PART]]
    texts += [" ".join(["x@example.org"] * size) for size in (PART - 1, PART, PART + 1, 2 * PART)]
    found = {row.doc_id: row for row in personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for key, text in enumerate(texts):
        spans = {kind: [m.span() for m in re.finditer(pattern, text) if valid(kind, m.group())] for kind, pattern in PLAIN.items()}
        listed = ",".join(f"{kind}:{start}:{end}" for kind in PLAIN for start, end in spans[kind])
        assert [found[key][f"n_{kind}"] for kind in PLAIN] == [len(spans[kind]) for kind in PLAIN]
        assert found[key].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
    assert len(found) == len(texts) and sum(row.n_email for row in found.values()) > 8 * PART
    assert personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
