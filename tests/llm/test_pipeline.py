"""The corpus pipeline on a small made-up corpus with known copies, passages and insults."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from bucketeer.llm import toxicity
from bucketeer.session import fresh_folder


def sentences(rng, n):
    return " ".join(f"w{rng.randrange(3000)}" for _ in range(n))


def test_stages_keep_clean_documents(spark):
    rng = random.Random(8)
    documents, labels = [], []
    for i in range(600):
        text = sentences(rng, 60)
        if i % 5 == 0:  # "badword" stands for an insult
            text += " badwords" if i % 10 else " badword, badwording"
        documents.append((i, text))
        labels.append((i, int(i % 5 == 0)))
    item = sentences(rng, 15)
    clean = documents[1][1]
    documents += [(1000, clean.upper()), (1001, clean + " end"), (1002, f"{sentences(rng, 50)} {item}"), (1003, "such a badword"), (1004, None), (1005, "x " * 30_000)]
    folder = fresh_folder(spark, "corpus")
    for name, rows, schema in (("documents", documents, "doc_id long, text string"), ("labels", labels, "doc_id long, toxic int"),
                               ("benchmark", [(1, item)], "item_id long, text string")):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    kept = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    expected = {i for i, toxic in labels if not toxic} | {1004, 1005}
    # Of the exact copies the largest doc_id stays, of the near copies the smallest.
    assert kept == expected - {1} | {1000}


def test_no_labels(spark):
    documents = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    assert toxicity.drop_toxic(documents, labels).count() == 2
