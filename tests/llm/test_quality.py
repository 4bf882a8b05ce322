import random
from collections import Counter

from pyspark.sql import functions as F

from cinewire.llm.divergence_rules import drop_low_quality, language_references, with_verdict
from cinewire.llm.kernel_quality import quality_scores
from tests.llm.rows import WORDS, documents, no_documents, prose, table


def test_counts_and_verdicts(spark):
    clean = [f"The {prose(i, 150)} of the {prose(i + 500, 30)}." for i in range(40)]
    shouted = " ".join(w.upper() + "!!" for w in prose(900, 150).split())
    docs = documents(spark, [*clean, shouted, "x #1\nx #1\n\nx #1 $"]).withColumn("lang", F.lit("en"))
    # The invented words are a language of their own, which needs its own references.
    references = language_references(docs.filter("doc_id between 12 and 51"))
    rows = with_verdict(docs, references).select("doc_id", "text", "_quality.*").collect()
    assert len(rows) == docs.count()
    for row in rows:
        words = (row.text or "").split()
        runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {j for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_repeat_words == len(covered)
        assert row.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    verdict = {r.doc_id: r for r in rows}
    assert all(verdict[i].kept for i in range(12, 52))
    assert not verdict[52].kept and not verdict[52].base_failed
    assert (verdict[53].n_symbols, verdict[53].n_dup_lines) == (4, 1)
    kept = drop_low_quality(docs, references)
    assert kept.columns == docs.columns and kept.count() == sum(r.kept for r in rows)
    assert drop_low_quality(no_documents(spark)).count() == 0


def test_verdicts_do_not_depend_on_other_documents(spark):
    # Invented texts: clean ones, and one bad text that most rows repeat.
    words = ["the", "the", "of", "and", "to", *WORDS]
    clean = [" ".join(random.Random(i).choices(words, k=300)) for i in range(5)]
    shouted = " ".join(w.upper() + "!!" for w in prose(900, 150).split())
    rows = [(i, t, lang) for lang in ("en", None, "xx") for i, t in enumerate([*clean, *[shouted] * 20])]
    kept = drop_low_quality(table(spark, rows, "doc_id long, text string, lang string")).select("lang", "doc_id").collect()
    assert Counter(map(tuple, kept)) == Counter((lang, i) for lang in ("en", None, "xx") for i in range(5))


def test_scores_separate_documents_that_were_not_labelled(spark):
    texts = [prose(i, 80) if i % 2 else prose(i, 80).upper().replace(" ", "!! ") for i in range(400)]
    docs = table(spark, list(enumerate(texts)), "doc_id long, text string")
    labels = docs.filter("doc_id < 300").select("doc_id", (F.col("doc_id") % 2).alias("label"))
    scores = {r.doc_id: r.score for r in quality_scores(docs, labels).collect()}
    assert len(scores) == 400 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == (i % 2 == 1) for i in range(300, 400)) >= 98


def test_scores_without_labels_or_rows(spark):
    labels = table(spark, [], "doc_id long, label int")
    rows = quality_scores(documents(spark), labels).collect()
    assert len(rows) == documents(spark).count() and {r.score for r in rows} == {0.5}
    assert quality_scores(no_documents(spark), labels).count() == 0
