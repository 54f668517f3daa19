"""Landing the transaction table as CSV and reading it back loses nothing."""

from txnrisk.operators.cleaning import training_columns
from txnrisk.sources.files import csv_roundtrip
from txnrisk.sources.tables import read_table


def _rows(df):
    rows = [tuple(None if v != v else v for v in r) for r in df.collect()]
    return sorted(rows, key=lambda t: tuple((x is None, repr(x)) for x in t))


def test_csv_round_trip_equals_the_table(spark, odd_dir):
    back = csv_roundtrip(spark, odd_dir)
    direct = training_columns(read_table(spark, odd_dir, "card_txns"))
    assert back.columns == direct.columns
    assert _rows(back) == _rows(direct)
