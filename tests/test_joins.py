"""Salted joins equal plain joins on skewed keys."""

from pyspark.sql import functions as F

from tidewater.operators.joins import hot_keys, salted_join


def test_salted_join_equals_plain_join(spark):
    big = spark.createDataFrame([(i, 7 if i % 3 == 0 else i % 50, float(i)) for i in range(6000)] +
                                [(6000, None, 1.0)], "id bigint, k bigint, v double")
    small = spark.createDataFrame([(k, f"name{k}") for k in range(0, 40)], "k bigint, name string")
    assert 7 in hot_keys(big, "k")
    for how in ("inner", "left"):
        got = salted_join(big, small, "k", how, buckets=8)
        want = big.join(small, "k", how)
        assert got.count() == want.count()
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_no_hot_keys_is_a_plain_join(spark):
    big = spark.createDataFrame([(i, i) for i in range(500)], "id bigint, k bigint")
    small = spark.createDataFrame([(i, "x") for i in range(500)], "k bigint, s string")
    out = salted_join(big, small, "k", hot=[])
    assert out.count() == 500 and "__salt" not in out.columns
    assert out.where(F.col("s").isNull()).count() == 0


def test_hot_key_list_is_bounded(spark):
    # every key holds the same share: with min_share 0.05 at most 20 keys can qualify
    df = spark.createDataFrame([(i, i % 200) for i in range(20000)], "id bigint, k bigint")
    assert len(hot_keys(df, "k", min_share=0.05, fraction=0.5)) <= 21
    skewed = spark.createDataFrame([(i, 0 if i % 2 else i) for i in range(4000)], "id bigint, k bigint")
    assert hot_keys(skewed, "k", min_share=0.05) == [0]
