"""Salted joins give the plain join's rows and spread a hot key."""

from pyspark.sql import functions as F

from quantfold.functions.joins import salted_join


def test_salted_join_equals_plain_join_and_spreads_the_hot_key(spark):
    # a third of the rows share one key
    big = spark.range(3000).select(
        F.col("id").alias("request_id"),
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(
            F.concat(F.lit("K"), (F.col("id") % 50).cast("string"))).alias("ticker"))
    small = spark.createDataFrame([("HOT", 1.0), ("K1", 2.0), ("K2", 3.0)],
                                  "ticker string, v double")
    for how in ("inner", "left"):
        plain = sorted(tuple(r) for r in big.join(small, "ticker", how).collect())
        salted = sorted(tuple(r) for r in
                        salted_join(big, small, ["ticker"], how, salt_of="request_id").collect())
        assert plain == salted
    spread = (big.where("ticker = 'HOT'")
              .select(F.pmod(F.xxhash64("request_id"), F.lit(16)).alias("s"))
              .groupBy("s").count().collect())
    assert len(spread) == 16 and max(r["count"] for r in spread) < 1000 / 8
