from segscope.functions.expressions import money_label, rating_label


def test_money_and_rating_labels(spark):
    df = spark.createDataFrame([(999999.0, 4.0), (1500000.0, 4.25), (None, None), (2.5e9, 7.0), (12.4, 1.05)], "usd double, score double")
    got = [(r[0], r[1]) for r in df.select(money_label("usd"), rating_label("score")).collect()]
    assert got == [("$1000K", "4"), ("$1.5M", "4.3"), ("$0", "—"), ("$2.5B", "7"), ("$12", "1.1")]
