"""Saving keyed rows to an external store through any connector, without storing a row twice.

A connector is a format name with its options, passed on unchanged; it needs to know
neither folders nor partitions. What the store already holds is read back first, and
only the difference is written, so a save that was cut short can simply be run again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketeer.operators.keyed import STORE_KEY
from bucketeer.session import fresh_folder

# What Spark reports when a target made of files holds none yet.
NOTHING_SAVED_YET = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_external(spark: SparkSession, connector: str, options: Mapping[str, str]) -> DataFrame:
    """Everything the external store holds."""
    return spark.read.format(connector).options(**options).load()


def stored_aside(rows: DataFrame, name: str) -> DataFrame:
    """The rows written to a new folder on shared storage, so that later steps don't compute them again."""
    folder = fresh_folder(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def save_difference(rows: DataFrame, connector: str, options: Mapping[str, str], key: Sequence[str] = STORE_KEY,
                    replaces_keys: bool = False) -> None:
    """Save the rows that the external store doesn't hold yet; whatever else it holds stays.

    A store that keeps one row per key replaces a changed row when it is written again:
    say so with ``replaces_keys``. In any other store that would leave two rows of one
    key, so a changed row is an error there, raised before anything is written.
    """
    spark = rows.sparkSession
    try:
        held = read_external(spark, connector, options).select(*rows.columns)
    except AnalysisException as error:
        if error.getCondition() not in NOTHING_SAVED_YET:
            raise
        rows.write.mode("append").format(connector).options(**options).save()
        return
    held = held.select(F.struct(*rows.columns).alias("held"), *[F.col(c).alias(f"held_{c}") for c in key])
    met = [F.col(c).eqNullSafe(F.col(f"held_{c}")) for c in key]
    compared = rows.join(held, met, "left").where(
        F.col("held").isNull() | ~F.struct(*rows.columns).eqNullSafe(F.col("held")))
    # Written first, so that the check and the save compare the store's rows only once.
    compared = stored_aside(compared, "difference")
    if not replaces_keys:
        changed = compared.where(F.col("held").isNotNull()).select(*key).take(1)
        if changed:
            raise ValueError(f"the store holds another row under the key {tuple(changed[0])}")
    compared.select(*rows.columns).write.mode("append").format(connector).options(**options).save()
