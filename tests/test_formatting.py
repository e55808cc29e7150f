"""Display labels: K/M currency and unit labels, signed percentages."""

from pyspark.sql import functions as F

from cellarlens.functions.formatting import count_label, magnitude_label, percent_label


def test_magnitude_labels(spark):
    vals = [1_500_000.0, 451_620_000.0, -1500.0, 999.994, 0.125, 1000.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    money = [r[0] for r in df.select(magnitude_label(F.col("v"), "$")).collect()]
    assert money == ["$1.5M", "$451.62M", "$-1.5K", "$999.99", "$0.12", "$1.0K", None]
    units = [r[0] for r in df.select(magnitude_label(F.col("v"))).collect()]
    assert units[0] == "1.5M" and units[2] == "-1.5K"


def test_percent_and_count_labels(spark):
    df = spark.createDataFrame([(30.7, 12), (-3.25, 0), (None, 7)], "p double, n long")
    got = [(r[0], r[1], r[2]) for r in df.select(percent_label(F.col("p"), 2), percent_label(F.col("p"), 1),
                                                 count_label(F.col("n"))).collect()]
    assert got == [(" 30.70 %", " 30.7 %", "12"), ("-3.25 %", "-3.2 %", "0"), (None, None, "7")]


def test_labels_round_the_exact_value(spark):
    df = spark.createDataFrame([(2_675_000.0,), (2_665_000.0,), (125_000.0,), (1_125_000.0,)], "x double")
    assert [r[0] for r in df.select(magnitude_label("x", "$")).collect()] == ["$2.67M", "$2.67M", "$125.0K", "$1.12M"]
