"""Toxicity as a severity grade, by cumulative-link ordinal regression.

A document's features are the words it contains and their beginnings, so that
inflected forms of one stem share a feature. One weight per feature serves all
grades: the chance that a document exceeds grade k is
``sigmoid(w . x - threshold[k])`` with rising thresholds, and the severity is the
expected grade. The model is fitted on at most ``max_rows`` labelled documents,
chosen by a hash of their id; every document is scored over its whole text.

Labels say toxic or not. Toxic documents are graded 1 to GRADES by how many
different toxic markers they hold, a marker being a feature found almost only in
toxic documents. Null and empty texts have severity below the cut unless most
labelled documents are toxic. Without toxic or without clean labels nothing is
toxic. Extra columns are carried along.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketeer.llm.common import frees_memory, prepare_python, table, text_bytes
from bucketeer.llm.shingles import letter_word_features

#: Labelled documents used to fit the model.
MAX_TRAINING_ROWS = 10_000
#: Severity grades above clean.
GRADES = 3
#: Features kept for fitting: those most associated with the label.
MAX_FEATURES = 5_000
#: A document is toxic from this expected grade on.
TOXIC_SEVERITY = 0.5


class SeverityModel(NamedTuple):
    features: np.ndarray  # sorted feature hashes
    weights: np.ndarray
    thresholds: np.ndarray  # rising, one per grade above clean


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def severity_of(score: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """The expected grade for each linear score."""
    return sigmoid(score[:, None] - thresholds).sum(axis=1)


def grade_by_markers(document: np.ndarray, feature: np.ndarray, toxic: np.ndarray, count: np.ndarray,
                     toxic_count: np.ndarray) -> np.ndarray:
    """Grades from 0 (clean) to GRADES, by thirds of the marker counts of toxic documents."""
    marker = (toxic_count >= 3) & (toxic_count >= 0.9 * count)
    markers = np.bincount(document[marker[feature]], minlength=len(toxic))
    steps = np.quantile(markers[toxic], np.arange(1, GRADES) / GRADES)
    return np.where(toxic, 1 + (markers[:, None] > steps).sum(axis=1), 0)


def fit_grades(document: np.ndarray, feature: np.ndarray, grade: np.ndarray, n_features: int,
               penalty: float = 2e-4, rounds: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the cumulative-link model with an L1 penalty, by proximal Adam.

    ``document`` and ``feature`` list the features that documents have.
    """
    n, top = len(grade), int(grade.max())
    share_above = np.array([(grade > k).mean() for k in range(top)])
    base = np.log((1 - share_above) / share_above)
    # Thresholds are the first one and positive steps, so they stay in order.
    values = np.concatenate([np.zeros(n_features), base[:1], np.log(np.maximum(np.diff(base), 0.05))])
    first, second = np.zeros_like(values), np.zeros_like(values)
    rate = 0.05
    for step in range(1, rounds + 1):
        steps = np.exp(values[n_features + 1:])
        limits = np.concatenate([[-np.inf], values[n_features] + np.concatenate([[0], np.cumsum(steps)]), [np.inf]])
        score = np.bincount(document, values[:n_features][feature], minlength=n)
        below, upto = sigmoid(limits[grade] - score), sigmoid(limits[grade + 1] - score)
        likelihood = np.maximum(upto - below, 1e-12)
        by_score = (1 - upto - below) / n  # of the negative log-likelihood
        by_limit = (np.bincount(grade, below * (1 - below) / likelihood, minlength=top + 1)[1:]
                    - np.bincount(grade, upto * (1 - upto) / likelihood, minlength=top + 1)[:-1]) / n
        gradient = np.concatenate([np.bincount(feature, by_score[document], minlength=n_features),
                                   [by_limit.sum()], by_limit[::-1].cumsum()[::-1][1:] * steps])
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        pace = rate / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
        values -= pace * first / (1 - 0.9**step)
        weights = values[:n_features]
        values[:n_features] = np.sign(weights) * np.maximum(np.abs(weights) - pace[:n_features] * penalty, 0)
    return values[:n_features], values[n_features] + np.concatenate([[0], np.cumsum(np.exp(values[n_features + 1:]))])


def fit(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> SeverityModel:
    """Fit the model on at most ``max_rows`` rows of ``labels`` (doc_id, toxic) and their documents."""
    prepare_python(documents.sparkSession)
    nothing = SeverityModel(np.empty(0, np.uint32), np.empty(0), np.full(GRADES, 40.0))
    sample = labels.where("toxic is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows).groupBy(
        "doc_id").agg(F.max("toxic").alias("toxic"))

    @frees_memory
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([letter_word_features(x).tobytes() for x in text_bytes(batch.column(0))], pa.binary()),
                 batch.column(1)], ["features", "toxic"])

    # The sample has at most max_rows rows of two numbers, so it is small enough to broadcast.
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(
        "text", (F.col("toxic") > 0).alias("toxic"))
    rows = texts.mapInArrow(extract, "features binary, toxic boolean").toArrow()
    toxic = rows.column("toxic").to_numpy()
    if toxic.all() or not toxic.any():
        return nothing
    sets = [np.frombuffer(x, np.uint32) for x in rows.column("features").to_pylist()]
    document = np.repeat(np.arange(len(sets), dtype=np.int32), [len(x) for x in sets])
    names, feature, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    toxic_count = np.bincount(feature, toxic[document], minlength=len(names))
    grade = grade_by_markers(document, feature, toxic, count, toxic_count)
    expected = count * toxic.mean()
    association = np.where(count >= 3, (toxic_count - expected)**2 / expected, 0)
    chosen = np.sort(np.argsort(-association, kind="stable")[:MAX_FEATURES])
    chosen = chosen[association[chosen] > 4]
    place = np.full(len(names), -1)
    place[chosen] = np.arange(len(chosen))
    used = place[feature] >= 0
    weights, thresholds = fit_grades(document[used], place[feature[used]], grade, len(chosen))
    return SeverityModel(names[chosen][weights != 0], weights[weights != 0], thresholds)


def score(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Every document as struct ``row`` with its ``severity``."""
    prepare_python(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    @frees_memory
    def severity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        features, weights, thresholds = shared.value
        for text in batches:
            scores = np.zeros(len(text))
            for i, content in enumerate(text_bytes(text)):
                found = letter_word_features(content)
                at = np.searchsorted(found, features)
                has = at < len(found)
                has[has] = found[at[has]] == features[has]
                scores[i] = weights[has].sum()
            yield pa.array(severity_of(scores, thresholds))

    return documents.select(F.struct("*").alias("row"), severity("text").alias("severity"))


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not toxic, all columns unchanged."""
    return score(documents, fit(documents, labels)).where(F.col("severity") < TOXIC_SEVERITY).select("row.*")


def toxicity_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's expected severity grade and whether it is toxic."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    return score(documents, fit(documents, table(spark, tables_dir, "labels"))).select(
        "row.doc_id", "severity", (F.col("severity") >= TOXIC_SEVERITY).alias("toxic"))
