import pytest

from holdwise.sources.csv_lookup import load_csv_lookup


def _write(path, text):
    import os

    os.makedirs(path, exist_ok=True)
    with open(f"{path}/part-0.csv", "w") as f:
        f.write(text)


def test_columns_are_taken_by_position(spark, scratch_dir):
    _write(f"{scratch_dir}/ex", "code,country\nXNYS,US\nXLON,GB\n")
    rows = load_csv_lookup(spark, "exchange_country", f"{scratch_dir}/ex").collect()
    assert [tuple(r) for r in rows] == [("XNYS", "US"), ("XLON", "GB")]


def test_malformed_line_fails(spark, scratch_dir):
    _write(f"{scratch_dir}/ww", "year,iso3,mv,close,weight,weight_float\n2020,USA,1,1,0.5,0.5\nnot-a-year,USA,1,1,x,0.5\n")
    with pytest.raises(Exception):
        load_csv_lookup(spark, "world_weights", f"{scratch_dir}/ww").collect()
