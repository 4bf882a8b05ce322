"""The corpus pipeline over a small folder: what each stage keeps, and what the token files hold in the end."""

from corpus_pipeline import STAGES, run
from tests.llm.rows import prose, table

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_take_effect(spark, scratch):
    item = prose(90, 15)
    texts = [*[prose(i, 60) for i in range(8)], prose(3, 60), f"{prose(91, 40)} {item}", "too short", None]
    rows = [(i, text, None, "web", 0) for i, text in enumerate(texts)]
    table(spark, rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    table(spark, [(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == [field.split()[0] for field in DOCS.split(", ")]
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept[:3] == [list(range(10)), [*range(8), 9], list(range(8))]
    assert set(kept[3]) == set(range(8)) and abs(len(kept[3]) - 12) <= 1
    assert sorted(r.doc_id for r in run(spark, scratch).collect()) == kept[3]
