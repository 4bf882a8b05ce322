"""Filters and the mixture keep columns that are named like those the operators add for themselves."""

import pytest
from pyspark.sql import functions as F

from cinewire.llm.contamination import drop_contaminated
from cinewire.llm.divergence_rules import drop_low_quality
from cinewire.llm.simhash_groups import drop_near_duplicates
from cinewire.llm.source_mixing import mix_sources
from tests.llm.rows import documents, table

NAMES = ["_fingerprint", "group", "_group", "contamination", "_contamination", "_Source", "_mix", "mix", "_rule", "rule",
         "rule_source", "_copy", "copy", "row", "quality", "_quality", "threshold", "size", "copies", "bin", "_null", "_first"]


@pytest.mark.parametrize("name", ["near duplicates", "contamination", "mixture", "quality"])
def test_columns_come_back_unchanged(spark, name):
    docs = documents(spark).withColumns({n: F.concat(F.lit(n), F.coalesce(F.col("doc_id"), F.lit(-1))) for n in NAMES})
    benchmark = table(spark, [(1, "One.")], "item_id long, text string")
    kept = {"near duplicates": drop_near_duplicates, "contamination": lambda d: drop_contaminated(d, benchmark),
            "mixture": mix_sources, "quality": drop_low_quality}[name](docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert rows and all(row[n] == f"{n}{-1 if row.doc_id is None else row.doc_id}" for row in rows for n in NAMES)
