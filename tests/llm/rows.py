"""Invented documents for the tests: odd texts, repeated rows, nulls and columns named like results."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, fingerprint string"
WORDS = [a + b for a in "ka lo mi nu pe ra".split() for b in "bo di fu ge ha".split()]


TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}


def table(spark, rows, schema):
    """A frame of tuples, whose columns ``schema`` lists as "name type, ..."."""
    columns = [c.split() for c in schema.split(",")]
    values = list(zip(*rows)) or [()] * len(columns)
    return spark.createDataFrame(pa.table({name: pa.array(v, TYPES[kind]) for (name, kind), v in zip(columns, values)}))


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


def documents(spark, more=()):
    shared = prose(1, 40)
    texts = [None, "", " \t\n", "One.", prose(2, 60), prose(2, 60), f"{prose(3, 50)}\n{shared} {prose(4, 9)}",
             f"{shared}\x0b{prose(5, 30)}", "é ß Été, don't <|endoftext|> x!", prose(6, 20_000), "a b " * 60, "w" * 30_000,
             *more]
    rows = [(i, t, ("en", None)[i % 2], ("web", "books", None)[i % 3], None, "n", "f") for i, t in enumerate(texts)]
    rows += [rows[4], (None, prose(7, 45), None, None, None, None, None)]
    return table(spark, rows, SCHEMA)


def no_documents(spark):
    return documents(spark).filter(F.lit(False))
