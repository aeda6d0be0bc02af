"""The stages from raw documents to packed sequences, on odd rows and on an empty table.

All texts, labels and benchmark items here are made up for the tests.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = "amber birch cedar delta ember fjord grove heath inlet jetty knoll ledge marsh north ocean".split()
SCHEMA = "doc_id long, text string, lang string, row string, document string, score string, component_id string"


def prose(seed: int, n: int) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) + str(rnd.randrange(90)) for _ in range(n))


ITEM = prose(50, 20)
TEXTS = [
    (1, prose(1, 100)),
    (1, prose(1, 100)),  # a repeated row
    (2, prose(1, 100).replace(" ", "\n", 3)),  # equal but for white space
    (3, prose(1, 100) + " end"),  # a near copy
    (4, None),
    (5, ""),
    (6, " \t\n"),
    (None, prose(2, 40)),
    (7, prose(3, 30) + " " + ITEM),  # repeats a benchmark item
    (8, prose(4, 6000)),
    (9, "one two"),
    (10, "one two"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables of labels, of one kind only, and of benchmark items, with a null in each column."""
    path = str(tmp_path_factory.mktemp("tables"))
    labels = spark.createDataFrame([(1, 1, 0), (8, 1, None), (None, 1, 0), (4, None, 0)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (None, "")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def table(spark, rows):
    return spark.createDataFrame([(*row, None, "a", "b", "c", "d") for row in rows], SCHEMA)


# Ids of the documents that each stage keeps of TEXTS. Of the texts 4 to 6, without words, the longest is 6.
KEPT = {
    "quality": [None, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10],
    "exact_dedup": [None, 1, 3, 6, 7, 8, 9],
    "near_dedup": [None, 4, 5, 6, 7, 8],
    "decontamination": [None, 1, 1, 2, 3, 4, 5, 6, 8, 9, 10],
}


@pytest.mark.parametrize("name", KEPT)
def test_stages_keep_whole_rows_of_the_right_documents(spark, folder, name):
    docs = table(spark, TEXTS)
    kept = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert {tuple(row) for row in rows} <= {tuple(row) for row in docs.collect()}
    found = sorted((row["doc_id"] for row in rows), key=lambda x: (x is not None, x))
    if name == "near_dedup":  # which one of a group stays depends on the order of the rows
        first = [x for x in found if x in (1, 2, 3)]
        short = [x for x in found if x in (9, 10)]
        assert len(first) == len(short) == 1
        found = [x for x in found if x not in (1, 2, 3, 9, 10)]
    assert found == KEPT[name]


def test_packing_keeps_all_ids_of_all_rows(spark, folder):
    packed = corpus_pipeline.pack_sequences(spark, table(spark, TEXTS), folder)
    rows = packed.collect()
    assert all(len(row["ids"]) == row["length"] <= 2048 for row in rows)
    assert sum(row["piece"] == 0 for row in rows) == len(TEXTS)
    assert sum(row["ids"][-1] == 0 for row in rows) == len(TEXTS)
    assert any(row["length"] == 2048 for row in rows)
    ends = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert ends.where("n != end or n > 2048").count() == 0


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_of_an_empty_table_are_empty(spark, folder, name, stage):
    docs = table(spark, [])
    kept = stage(spark, docs, folder)
    assert kept.count() == 0
    assert name == "packing" or kept.columns == docs.columns
