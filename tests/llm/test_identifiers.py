import re
import time

from pyspark.sql import functions as F

from cinewire.llm.contextual_identifiers import find_identifiers, span_list
from tests.llm.rows import documents, no_documents, table

FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
# Invented identifiers, made up for the test.
TEXTS = ["a@b.co_x@y.z a@b@c.d", "1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.004", "4111 1111 1111 1111 4111-1111-1111-1112",
         "+49 (30) 1234-5678 é +1+1 2345678901", "7" * 3000, "x@y.z " * 500, "joe99(at)mail.example again",
         *[f"Reach me at {name}@mail.example today" for name in ("ab", "cd", "ef", "gh")],
         "reach me  at joe99(at)mail.example."]


def plain_spans(text):
    found = []
    for place, (kind, form) in enumerate(FORMS.items()):
        for m in re.finditer(form, text):
            digits = [int(c) for c in re.sub("[^0-9]", "", m[0])]
            luhn = sum(sum(divmod(d * 2, 10)) if i % 2 else d for i, d in enumerate(reversed(digits)))
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 14 <= len(digits) <= 19 and luhn % 10 == 0, "phone": 10 <= len(digits) <= 15}[kind]:
                found.append((m.start(), place, m.end(), kind))
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_fixed_forms_and_forms_known_by_context(spark):
    docs = documents(spark, TEXTS)
    rows = (find_identifiers(docs).withColumns({c: span_list(F.col(c)) for c in ("base", "spans")})
            .join(docs.select("doc_id", "text").distinct(), "doc_id").collect())
    assert len(rows) == docs.count() - 1
    for row in rows:
        assert row.base == plain_spans(row.text or "")
        assert set(row.base.split(",")) <= set(row.spans.split(",")) or not row.base
    spans = {r.doc_id: r.spans for r in rows}
    assert spans[18] == "email:0:21" and spans[23] == "email:13:34"


def test_one_word_and_long_words_are_contexts(spark):
    # Invented contact lists, made up for the test.
    long_word = "w" * 70
    texts = [*[f"Tel: +49 30 555 010{i} Mail: a{i}@mail.example" for i in range(5)], "Tel: 555-0134 Mail: joe(at)mail9.example",
             *[f"{long_word} {'v' * 70} +49 30 555 020{i}" for i in range(5)], f"{long_word} {'v' * 70} 555-0177"]
    rows = find_identifiers(table(spark, list(enumerate(texts)), "doc_id long, text string")).collect()
    spans = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans] for r in rows}
    assert spans[5] == ["555-0134", "joe(at)mail9.example"] and spans[11] == ["555-0177"]


def test_time_grows_with_the_text(spark):
    """Invented log lines, made up for the test."""
    def seconds(lines):
        text = "".join(f"{i} host 10.0.{i % 256}.7 took {i % 97} ms\n" for i in range(lines))
        docs = table(spark, [(1, text)], "doc_id long, text string")
        started = time.perf_counter()
        base = find_identifiers(docs).first().base
        assert len(base) == lines and text[base[-1].start:base[-1].end] == f"10.0.{(lines - 1) % 256}.7"
        return time.perf_counter() - started

    seconds(1000)
    assert seconds(60_000) < 60


def test_no_rows(spark):
    assert find_identifiers(no_documents(spark)).count() == 0
