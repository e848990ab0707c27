"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALTS = 16


def salted_join(big: DataFrame, small: DataFrame, keys: list[str], how: str = "inner",
                salt_of: str | None = None, salts: int = DEFAULT_SALTS) -> DataFrame:
    """Equi-join where ``big`` may hold a hot key; ``small`` is per key and small.

    Each ``big`` row gets a salt from a hash of ``salt_of`` (a unique column,
    default the first key) and ``small`` is replicated once per salt, so a
    key holding a third of ``big`` spreads over ``salts`` join partitions
    instead of one.  The replicated side grows only by ``salts``.  ``how`` is
    'inner' or 'left' (``big`` on the left).
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    col = salt_of or keys[0]
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(F.col(col)), F.lit(salts)))
    salted_small = small.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    return salted_big.join(salted_small, keys + ["_salt"], how).drop("_salt")


def asof_join(rows: DataFrame, events: DataFrame, key: str, at: str, since: str,
              bucket_seconds: int = 3600) -> DataFrame:
    """Add to each row the columns of its key's newest event not later than the row's time ``at``.

    ``events`` has the key, a time ``since`` and other columns; its times are unique per key.  Rows without an earlier event get NULLs.

    Time is cut into buckets.  A window per key and bucket finds events of the same bucket; the newest event before it is carried in
    from a small table of buckets.  So a key with a large share of the rows spreads over as many tasks as it has buckets.
    """
    kept = [c for c in events.columns if c != key]

    def bucket(column: str) -> F.Column:
        return F.floor(F.unix_micros(column) / (bucket_seconds * 1_000_000))

    asked = rows.select(F.struct("*").alias("_row"), F.col(key), F.col(at).alias("_at"), bucket(at).alias("_bucket"))
    known = events.select(F.struct(*kept).alias("_event"), F.col(key), F.col(since).alias("_at"), bucket(since).alias("_bucket"))
    newest = known.groupBy(key, "_bucket").agg(F.max_by("_event", "_at").alias("_event"))
    wanted = asked.select(key, "_bucket").distinct().withColumn("_wanted", F.lit(True))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (newest.join(wanted, [key, "_bucket"], "full_outer")
               .select(key, "_bucket", "_wanted", F.last("_event", ignorenulls=True).over(before).alias("_event"))
               .where(F.col("_wanted") & F.col("_event").isNotNull())
               .select("_event", key, F.lit(None).cast("timestamp").alias("_at"), "_bucket"))
    line = (known.unionByName(carried).unionByName(asked, allowMissingColumns=True))
    # at equal times the event comes first, so that it counts as known
    w = Window.partitionBy(key, "_bucket").orderBy(F.col("_at").asc_nulls_first(), F.col("_row").isNotNull())
    found = line.withColumn("_event", F.last("_event", ignorenulls=True).over(w)).where(F.col("_row").isNotNull())
    return found.select("_row.*", *[F.col(f"_event.{c}").alias(c) for c in kept])
