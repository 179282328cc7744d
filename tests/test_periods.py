import datetime

from pyspark.sql import functions as F

from holdwise.functions.periods import quarter_end_date, shift_key, shift_period


def test_shift_key_carries_and_borrows_years():
    assert shift_key(202304, 1) == 202401
    assert shift_key(202302, 1, "half") == 202401
    assert shift_key(202311, 3, "month") == 202402
    assert shift_key(202301, -1) == 202204
    assert shift_key(202304, -3) == 202301


def test_shift_period_column_keeps_null(spark):
    df = spark.createDataFrame([(202301,), (202304,), (None,)], "q int")
    out = df.select(shift_period("q", -1).alias("p"), shift_period("q", 1).alias("n")).collect()
    assert [tuple(r) for r in out] == [(202204, 202302), (202303, 202401), (None, None)]


def test_quarter_dates(spark):
    row = spark.createDataFrame([(202303,)], "q int").select(
        quarter_end_date("q").alias("e"), F.date_add(quarter_end_date("q"), 1).alias("r")
    ).first()
    assert row["e"] == datetime.date(2023, 9, 30)
    assert row["r"] == datetime.date(2023, 10, 1)
