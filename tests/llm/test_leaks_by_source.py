"""Leaks per source on a few made-up documents, and against a plain count."""

import os

from zonelake.llm import contamination
from zonelake.sources.inputs import raw_table

ITEM = "which planet of the solar system has the shortest year of all answer mercury because it is nearest"


def test_leaks_are_counted_per_source(spark):
    items = contamination.split_items(spark.createDataFrame([(1, ITEM)], "item_id long, text string"))
    docs = spark.createDataFrame([
        (1, "web", f"before {ITEM} after"), (1, "web", f"before {ITEM} after"), (2, "web", "nothing to see here"), (3, "books", "a clean book"),
        (4, None, ITEM), (5, None, None)], "doc_id long, source string, text string")
    got = {r["source"]: tuple(r)[1:] for r in contamination.leaked_items_by_source(docs, items).collect()}
    assert got == {"web": (2, 1, 0.5, 1), "books": (1, 0, 0.0, 0), None: (2, 1, 0.5, 1)}
    assert {r["leaked_items"] for r in contamination.leaked_items_by_source(docs, items.limit(0)).collect()} == {0}


def test_sources_of_a_corpus_match_its_leaks(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    source = {r["doc_id"]: r["source"] for r in raw_table(spark, root, "documents").select("doc_id", "source").collect()}
    expected = {s: set() for s in source.values()}
    for r in contamination.contamination_query(spark, root).collect():
        expected[source[r["doc_id"]]].add(r["doc_id"])
    got = {r["source"]: r["leaking_documents"] for r in contamination.leaked_items_by_source_query(spark, root).collect()}
    assert got == {s: len(docs) for s, docs in expected.items()} and sum(got.values()) > 0
