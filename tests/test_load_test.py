"""The laws of generated load-test traffic."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from bucketeer.operators.load_test import multiplied_traffic
from bucketeer.sources.tables import emitted_tuples


def test_traffic_is_multiplied_minute_by_minute(spark, small_dir):
    tuples = emitted_tuples(spark, small_dir)
    # Made up for the test: a minute too busy for one task.
    busy = spark.range(150).select(F.col("id") - 1000, F.lit("word").alias("source"), F.lit("busy").alias("word"),
                                   F.timestamp_seconds(F.lit(1_772_500_000)).alias("emitted_at")).toDF("tuple_id", "source", "word", "emitted_at")
    tuples = tuples.unionByName(busy, allowMissingColumns=True)
    made = multiplied_traffic(tuples, 10, 1).toPandas()
    recorded = tuples.where("source in ('word', 'sentence') and emitted_at is not null").dropDuplicates(["tuple_id"]).toPandas()

    def per_minute(rows):
        return Counter(zip(rows.source, rows.emitted_at.dt.floor("min")))

    assert per_minute(made) == {key: 10 * n for key, n in per_minute(recorded).items()}
    assert made.tuple_id.is_unique and made.task.max() > 0
    for _, rows in made.sort_values("seq").groupby(["source", "task"]):
        assert list(rows.seq) == list(range(len(rows)))
        assert len(rows) == 1 or rows.emitted_at.diff().min().total_seconds() >= 0.1
    assert (made.date == made.emitted_at.dt.strftime("%a %b %d %H:%M:%S UTC %Y")).all()
    for source, rows in made.groupby("source"):
        real = recorded[recorded.source == source].word.value_counts(normalize=True, dropna=False)
        drawn = rows.word.value_counts(normalize=True, dropna=False)
        assert set(drawn.index.dropna()) <= set(real.index.dropna())
        assert (drawn.reindex(real.index, fill_value=0) - real).abs().max() < max(0.01, 2 / len(rows) ** 0.5)


def test_draws_depend_on_the_seed_alone(spark, tiny_dir):
    tuples = emitted_tuples(spark, tiny_dir)
    first, again = multiplied_traffic(tuples, 10, 1), multiplied_traffic(tuples.repartition(7), 10, 1)
    assert first.exceptAll(again).isEmpty() and first.count() == again.count()
    assert not first.exceptAll(multiplied_traffic(tuples, 10, 2)).isEmpty()
