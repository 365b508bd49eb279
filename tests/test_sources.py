"""Readers and writers of the reference files and stores."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from equity_panel import schema as S
from equity_panel.functions.columns import pad_ticker
from equity_panel.sources import sheets
from equity_panel.sources.store import scan_store, scan_table, write_months

from .builders import d


def _tmp(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="io-", dir="/tmp"), name)


def test_pad_ticker_never_truncates(spark):
    df = spark.createDataFrame([("5930",), ("00104K",), ("1234567",), ("7",)], "code string")
    got = [r.t for r in df.select(pad_ticker("code").alias("t")).collect()]
    assert got == ["005930", "00104K", "1234567", "000007"]


def test_sector_csv_round_trip_keeps_text_exactly(spark):
    # Made-up sheet rows for the test: padding, empty and NULL sectors, trailing spaces.
    rows = [
        ("5930", "가나전자", "KOSPI", "전자부품", "72,300", "+1,200", "431000000000"),
        ("00104K", "Delta Co", "KOSDAQ", "", "1,000", "-5", "1"),
        ("1234567", "라마 ", "KOSPI", None, None, "+0", ""),
        ("42", "운송사", "KOSPI", "운송 ", "5", "+0", "9"),
    ]
    sheet = spark.createDataFrame(rows, S.SECTOR_SHEET)
    path = _tmp("sheet_csv")
    sheets.write_sector_sheet_csv(sheet, path, "EUC-KR")
    back = sheets.read_sector_sheet_csv(spark, path, "EUC-KR")
    assert sorted(back.collect()) == sorted(sheet.collect())
    tickers = {r.ticker for r in sheets.sector_sheet_rows(back).collect()}
    assert tickers == {"005930", "00104K", "1234567", "000042"}


def test_exclusion_document_is_read_as_a_set(spark):
    path = _tmp("excluded.json")
    with open(path, "w", encoding="utf-8") as f:
        json.dump({"excluded_tickers": ["088980", "088980", "330590", "00104K"]}, f, indent=2)
    got = {r.ticker for r in sheets.exclusion_set(sheets.read_exclusion_documents(spark, path))
           .collect()}
    assert got == {"088980", "330590", "00104K"}


def test_malformed_exclusion_document_fails_loudly(spark):
    path = _tmp("broken.json")
    with open(path, "w", encoding="utf-8") as f:
        f.write('{"excluded_tickers": ["088980", ')  # truncated on purpose for the test
    with pytest.raises(Exception):
        sheets.exclusion_set(sheets.read_exclusion_documents(spark, path)).collect()


def test_exclusion_document_without_the_list_fails(spark):
    path = _tmp("other.json")
    with open(path, "w", encoding="utf-8") as f:
        json.dump({"tickers": ["088980"]}, f)
    with pytest.raises(ValueError):
        sheets.read_exclusion_documents(spark, path)


def test_missing_store_starts_empty_with_its_schema(spark):
    df = scan_store(spark, _tmp("no_store"), S.FUNDAMENTAL_STORE)
    assert df.count() == 0
    assert df.schema.fieldNames() == [*S.FUNDAMENTAL_STORE.fieldNames(), "month"]


def test_store_scan_nulls_non_finite_doubles(spark):
    path = _tmp("fund")
    rows = [(1, 0, None, "000001", "A", 10, float("nan"), float("inf"), 1, float("-inf"), 2)]
    spark.createDataFrame(rows, S.FUNDAMENTALS_RAW).write.parquet(path)
    got = scan_table(spark, path, S.FUNDAMENTALS_RAW).first()
    assert (got.per, got.pbr, got.div_yield) == (None, None, None)
    assert (got.bps, got.eps, got.dps) == (10, 1, 2)


def test_nan_is_not_a_value_after_the_scan(spark):
    path = _tmp("fund2")
    rows = [(1, i, None, "000001", "A", 1, v, 1.0, 1, 1.0, 1)
            for i, v in enumerate([1.0, float("nan"), 3.0])]
    spark.createDataFrame(rows, S.FUNDAMENTALS_RAW).write.parquet(path)
    agg = scan_table(spark, path, S.FUNDAMENTALS_RAW).agg(F.max("per").alias("m"),
                                                         F.count("per").alias("n")).first()
    assert (agg.m, agg.n) == (3.0, 2)


def test_pandas_store_with_korean_names_and_nanosecond_dates(spark):
    import pandas as pd

    from equity_panel.sources.imports import read_pandas_store

    path = _tmp("ohlcv.parquet")
    pdf = pd.DataFrame({
        "날짜": pd.to_datetime(["2024-01-02", "2024-01-03"]),
        "종목코드": ["005930", "00104K"],
        "종목명": ["가나전자", "다라"],
        "종가": [72300, 1500],
        "등락률": [float("nan"), 1.5],
    })
    pdf.to_parquet(path, index=False)
    got = read_pandas_store(spark, path, S.PRICE_STORE).orderBy("date").collect()
    assert [tuple(r) for r in got] == [
        (d("2024-01-02"), "005930", "가나전자", 72300, None),
        (d("2024-01-03"), "00104K", "다라", 1500, 1.5),
    ]


def test_many_tasks_write_few_files(spark, tmp_path):
    days = [(dt.date(2024, m, k), f"{t:06d}", "x", 1, 0.0) for m in (1, 2, 3) for k in range(1, 29) for t in range(5)]
    rows = spark.createDataFrame(days, S.PRICE_STORE).repartition(20)
    write_months(spark, rows, f"{tmp_path}/store", S.PRICE_STORE, f"{tmp_path}/staging")
    stored = scan_store(spark, f"{tmp_path}/store", S.PRICE_STORE)
    assert stored.count() == len(days) and len(stored.inputFiles()) == 3
