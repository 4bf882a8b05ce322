"""Operators: keep-first, consecutive numbering, components; scans read only needed columns."""

from pyspark.sql import functions as F

from cinewire.operators.components import connected_components
from cinewire.operators.overlap import held_sets
from cinewire.operators.similarity import pearson
from cinewire.operators.relational import keep_first, number_rows
from cinewire.plans import ratings as R


def test_keep_first_hot_and_null_keys(spark):
    rows = [("hot", i, f"v{i}") for i in range(500, 0, -1)] + [(None, 7, "n7"), (None, 3, "n3"), ("cold", 1, "c1")]
    df = spark.createDataFrame(rows, "k string, pos long, v string").repartition(9)
    got = sorted((r.k or "", r.pos, r.v) for r in keep_first(df, ["k"], ["pos"]).collect())
    assert got == [("", 3, "n3"), ("cold", 1, "c1"), ("hot", 1, "v1")]
    last = sorted((r.k or "", r.pos) for r in keep_first(df, ["k"], ["pos"], descending=True).collect())
    assert last == [("", 7), ("cold", 1), ("hot", 500)]


def test_number_rows_is_consecutive_in_order(spark):
    df = spark.createDataFrame([(i % 3, (i * 7919) % 1000, i) for i in range(1000)], "a long, b long, i long")
    out = number_rows(df.repartition(5), ["a", "b", "i"], start=10, name="n", partitions=6).collect()
    ordered = sorted(out, key=lambda r: (r.a, r.b, r.i))
    assert [r.n for r in ordered] == list(range(10, 1010))


def test_number_rows_on_empty_input(spark):
    df = spark.createDataFrame([], "a long")
    assert number_rows(df, ["a"], start=1).count() == 0


def test_components_on_a_chain(spark):
    edges = [(i, f"k{i // 2}") for i in range(40)] + [(i, f"j{(i + 1) // 2}") for i in range(40)] + [(100, "alone")]
    df = spark.createDataFrame(edges, "node long, key string")
    comps = {r.node: r.component for r in connected_components(df).collect()}
    assert {comps[i] for i in range(40)} == {0}
    assert comps[100] == 100


def test_scans_read_only_needed_columns(spark, sf01):
    plan = R.top_rated_movies_job(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<movie_id:bigint,rating:int>" in plan
    assert "ReadSchema: struct<movie_id:bigint,title:string>" in plan
    plan = R.mean_age_by_occupation_job(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<age:int,occupation:string>" in plan
    assert "IsNotNull(occupation)" in plan


def test_constant_ratings_have_no_score(spark):
    # 10 / 3 has no exact binary form, so merged deviations of it need not be exactly zero.
    pairs = spark.range(0, 4000, 1, 16).select(
        (F.col("id") % 2).alias("title"), F.lit(10.0 / 3).alias("x"), (F.col("id") % 5).cast("double").alias("y"))
    flipped = pairs.select((F.col("title") + 2).alias("title"), F.col("y").alias("x"), F.col("x").alias("y"))
    rows = pearson(pairs.union(flipped), ["title"]).collect()
    assert len(rows) == 4 and all(r.score is None for r in rows)


def test_held_sets_are_not_sent_through_the_driver(spark, capsys):
    # Spark knows the size of these rows, and it is small.
    sets = spark.sql("SELECT k, cast(items AS array<long>) FROM VALUES (1, array(1, 2, 3, 4)), (2, array(1, 2, 3, 5)), "
                     "(3, array(7, 8)), (4, array()) AS t(k, items)")
    parts, wholes = sets.toDF("part", "part_items"), sets.toDF("whole", "whole_items")
    found = held_sets(parts, wholes, 0.7)
    found.explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out
    assert {(r.part, r.whole, r.shared) for r in found.collect()} == {(1, 1, 4), (2, 2, 4), (3, 3, 2), (1, 2, 3), (2, 1, 3)}


def test_items_of_one_set_bring_no_candidates(spark):
    sets = spark.createDataFrame([(1, [1, 2, 3, 4]), (2, [1, 2, 3, 5]), (3, [7, 8])], "k long, items array<long>")
    found = held_sets(sets.toDF("part", "part_items"), sets.toDF("whole", "whole_items"), 0.7, least_holders=2).collect()
    assert {(r.part, r.whole) for r in found if r.part != r.whole} == {(1, 2), (2, 1)}
    assert not [r for r in found if r.part == 3]
