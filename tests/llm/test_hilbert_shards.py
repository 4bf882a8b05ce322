from itertools import product

from pyspark.sql import functions as F

from cinewire.llm.hilbert_shards import hilbert_index, with_shards
from tests.llm.rows import documents, no_documents, table

DIMENSIONS = ["lang", "source", "size"]


def sized(docs):
    return docs.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)) + 1).withColumn("shard", F.lit("old"))


def test_curve_visits_every_cell_and_never_jumps(spark):
    for dimensions, bits in ((1, 4), (2, 4), (3, 2)):
        names = "abc"[:dimensions]
        points = table(spark, list(product(range(1 << bits), repeat=dimensions)), ", ".join(f"{n} int" for n in names))
        walked = sorted(points.select(hilbert_index([F.col(n) for n in names], bits).alias("index"), *names).collect())
        assert [row["index"] for row in walked] == list(range(1 << bits * dimensions))
        assert all(sum(abs(x - y) for x, y in zip(a[1:], b[1:])) == 1 for a, b in zip(walked, walked[1:]))


def test_shards_share_the_size_and_number_their_rows(spark):
    docs = sized(documents(spark))
    rows = with_shards(docs, DIMENSIONS, "size", 4).collect()
    assert sorted(r.doc_id or -1 for r in rows) == sorted(r.doc_id or -1 for r in docs.collect())
    largest, total = max(r["size"] for r in rows), sum(r["size"] for r in rows)
    for shard in range(4):
        inside = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in inside) == list(range(len(inside)))
        assert abs(sum(r["size"] for r in inside) - total / 4) <= largest
    assert {r.shard for r in rows} <= set(range(4))
    again = with_shards(docs, DIMENSIONS, "size", 4).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_a_shard_covers_a_small_part_of_every_dimension(spark):
    rows = [(x, y, 1) for x, y in product(range(32), repeat=2)]
    shards = with_shards(table(spark, rows, "x int, y int, size int"), ["x", "y"], "size", 16).groupBy("shard").agg(
        F.max("x") - F.min("x"), F.max("y") - F.min("y"), F.count("*")).collect()
    assert [tuple(s) for s in sorted(shards)] == [(i, 7, 7, 64) for i in range(16)]


def test_few_or_no_rows(spark):
    assert with_shards(sized(no_documents(spark)), DIMENSIONS, "size").collect() == []
    one = with_shards(sized(documents(spark)).filter("doc_id = 3"), DIMENSIONS, "size").collect()
    assert [r.slot for r in one] == [0]
