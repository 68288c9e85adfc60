"""Properties of the ordered scan and of last-write-wins on small generated inputs."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from bucketeer.operators.keyed import last_write_wins
from bucketeer.operators.ordered import scan_sorted

groups = st.sampled_from(["hot", "hot", "hot", "a", "b", None])
rows = st.lists(st.tuples(groups, st.one_of(st.none(), st.integers(0, 6))), min_size=1, max_size=120)


@settings(max_examples=8, deadline=None)
@given(rows, st.integers(1, 6))
def test_scan_matches_windows(spark, data, parts):
    df = spark.createDataFrame([(g, o, i) for i, (g, o) in enumerate(data)], "g string, o int, id int").repartition(parts)
    got = scan_sorted(df, ["g"], [("o", True)], position="pos", rank="rk", previous=["o"])
    w = Window.partitionBy("g").orderBy(F.col("o").desc_nulls_last())
    ranks = {r["id"]: r["rk"] for r in df.withColumn("rk", F.rank().over(w)).collect()}
    out = got.collect()
    assert len(out) == len(data)
    for r in out:
        assert r["rk"] == ranks[r["id"]]
    by_group: dict = {}
    for r in out:
        by_group.setdefault(r["g"], []).append(r)
    for members in by_group.values():
        members.sort(key=lambda r: r["pos"])
        assert [r["pos"] for r in members] == list(range(1, len(members) + 1))
        for before, after in zip(members, members[1:]):
            assert after["prev_o"] == before["o"]
        assert members[0]["prev_o"] is None


writes = st.lists(st.tuples(st.sampled_from(["m1", "m2"]), st.sampled_from(["k1", "k2", "k3"]),
                            st.one_of(st.none(), st.sampled_from(["x", "y", "é"])), st.integers(0, 3)),
                  min_size=1, max_size=40)


@settings(max_examples=8, deadline=None)
@given(writes, st.integers(0, 40))
def test_last_write_wins_ignores_order_split_and_repeats(spark, data, cut):
    schema = "minute string, interaction_time string, value string, writetime long"
    df = spark.createDataFrame(data, schema)
    once = sorted(last_write_wins(df, value_cols=["value"], count_col=None).collect())
    parts = [spark.createDataFrame(data[:cut], schema), spark.createDataFrame(data[cut:], schema)]
    staged = last_write_wins(parts[1], value_cols=["value"], count_col=None).unionByName(parts[0])
    assert sorted(last_write_wins(staged, value_cols=["value"], count_col=None).collect()) == once
    doubled = df.unionByName(df)
    assert sorted(last_write_wins(doubled, value_cols=["value"], count_col=None).collect()) == once
    for r in once:
        top = max(w for m, k, v, w in data if (m, k) == (r["minute"], r["interaction_time"]))
        candidates = [v for m, k, v, w in data if (m, k) == (r["minute"], r["interaction_time"]) and w == top]
        non_null = [v.encode() for v in candidates if v is not None]
        assert r["value"] == (max(non_null).decode() if non_null else None)


def test_hot_group_is_spread_over_tasks(spark):
    # nine rows in ten belong to one group
    df = spark.range(20000).select(
        F.when(F.col("id") % 10 == 0, F.concat(F.lit("g"), (F.col("id") % 7).cast("string"))).otherwise("hot")
        .alias("g"), (F.col("id") * 7919 % 20000).alias("o"))
    # small inputs are merged into one task by adaptive execution; keep the range partitions apart here
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = scan_sorted(df, ["g"], [("o", False)], position="pos")
        hot_tasks = out.filter(F.col("g") == "hot").select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert hot_tasks > 1
    hot = out.filter(F.col("g") == "hot").orderBy("o").select("pos").collect()
    assert [r["pos"] for r in hot] == list(range(1, len(hot) + 1))


def test_scan_keeps_large_integers_and_pieces_connect(spark):
    # 2^53 + 1 and its like have no exact double; a null beside them must not change them
    big = 2**53 + 1
    data = [("g", i, None if i % 5 == 0 else big + i) for i in range(400)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = scan_sorted(spark.createDataFrame(data, "g string, o int, v long"), ["g"], [("o", False)],
                          position="pos", rank="rk", previous=["v"]).orderBy("o").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert [(r.g, r.o, r.v) for r in out] == data
    assert [r.pos for r in out] == [r.rk for r in out] == list(range(1, 401))
    assert [r.prev_v for r in out] == [None] + [v for _, _, v in data[:-1]]
