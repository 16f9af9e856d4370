"""Scalar rules: amount text, date text, receipt lag and record text."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from apflow.functions.amounts import parse_amount
from apflow.functions.dates import is_late, month_lag, parse_date
from apflow.functions.records import is_random_uuid, message_key, record_text, value_text

AMOUNTS = [
    ("12.5", 12.5),
    ("\u00a012.5\u00a0", None),
    ("\t 12.5\r\n", 12.5),
    ("\t12.5\n", 12.5),
    (" 12.5 ", 12.5),
    ("-40", -40.0),
    ("+.5", 0.5),
    ("5.", 5.0),
    ("1e3", 1000.0),
    ("12.3456E2", 1234.56),
    ("5d", 5.0),
    ("2.5F", 2.5),
    ("NaN", "nan"),
    ("inf", math.inf),
    ("-Infinity", -math.inf),
    ("+Infinity", math.inf),
    ("1,200.50", None),
    ("$5.00", None),
    ("(5.00)", None),
    ("0x1p3", None),
    ("", None),
    ("   ", None),
    ("1e", None),
    ("12.5.1", None),
    (None, None),
]


def test_amount_rule(spark):
    df = spark.createDataFrame([(t,) for t, _ in AMOUNTS], "t string")
    got = [r.v for r in df.select(parse_amount(F.col("t")).alias("v")).collect()]
    for (text, want), value in zip(AMOUNTS, got):
        if want == "nan":
            assert value is not None and math.isnan(value), text
        else:
            assert value == want, text


DATES = [
    ("03/07/2019", datetime.date(2019, 3, 7)),
    ("3/7/2019", datetime.date(2019, 3, 7)),
    ("03-07-2019", datetime.date(2019, 3, 7)),
    ("003/07/2019", datetime.date(2019, 3, 7)),
    ("3-7-2019", datetime.date(2019, 3, 7)),
    ("03/07/2019 10:15", datetime.date(2019, 3, 7)),
    ("03/07/2019x", datetime.date(2019, 3, 7)),
    ("3/ 7/2019", datetime.date(2019, 3, 7)),
    (" 03/07/2019", datetime.date(2019, 3, 7)),
    ("\t03/07/2019", datetime.date(2019, 3, 7)),
    ("03/07/19", datetime.date(19, 3, 7)),
    ("02/29/2020", datetime.date(2020, 2, 29)),
    ("10/10/1582", datetime.date(1582, 10, 10)),
    ("02/29/2019", None),
    ("02/30/2019", None),
    ("13/01/2019", None),
    ("00/00/0000", None),
    ("2019-03-07", None),
    ("03/07-2019", None),
    ("n/a", None),
    ("", None),
    ("9999", None),
    (None, None),
]


def test_date_rule(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATES], "t string")
    got = [r.d for r in df.select(parse_date(F.col("t")).alias("d")).collect()]
    assert got == [want for _, want in DATES]


LAGS = [
    ("2019-01-15", "2020-01-15", 12.0, False),
    ("2019-01-15", "2020-01-16", 12.03225806, True),
    ("2019-02-28", "2020-02-29", 12.0, False),
    ("2019-03-01", "2020-03-01", 12.0, False),
    ("2020-02-29", "2021-02-28", 12.0, False),
    ("2020-02-29", "2021-03-01", 12.09677419, True),
    ("2020-01-01", "2018-01-01", -24.0, False),
    ("2019-01-31", "2020-02-01", 12.03225806, True),
]


@pytest.mark.parametrize("invoiced, received, months, late", LAGS)
def test_receipt_lag(spark, invoiced, received, months, late):
    df = spark.createDataFrame([(invoiced, received)], "i string, r string").select(
        F.to_date("i").alias("i"), F.to_date("r").alias("r")
    )
    row = df.select(month_lag(F.col("r"), F.col("i")).alias("m"), is_late(F.col("r"), F.col("i")).alias("late")).first()
    assert row.m == pytest.approx(months, abs=1e-8)
    assert row.late is late
    assert (row.m / 12 > 1.0) is late


def test_late_is_false_for_missing_dates(spark):
    df = spark.createDataFrame([(None, "2020-01-01")], "i string, r string").select(
        F.to_date("i").alias("i"), F.to_date("r").alias("r")
    )
    assert df.select(is_late(F.col("r"), F.col("i")).alias("x")).first().x is False


def test_double_text_is_java_form(spark):
    values = [100.0, 9999999.99, 10000000.0, 0.0001, 0.001, -40.0, float("nan"), float("inf"), None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.t for r in df.select(value_text(F.col("v")).alias("t")).collect()]
    assert got == ["100.0", "9999999.99", "1.0E7", "1.0E-4", "0.001", "-40.0", "NaN", "Infinity", "null"]


def test_record_text_and_keys(spark):
    from apflow.schema import INVOICE_SCHEMA

    row = {f.name: None for f in INVOICE_SCHEMA.fields}
    row.update(invoiceno="I04", invoicevendorname="Acme", invoicedate="03/01/2019",
               invoicerecvddate="03-02-2020", invoicestatusdesc="Pending")
    df = spark.createDataFrame([row], INVOICE_SCHEMA)
    out = df.select(record_text().alias("v"), message_key().alias("k")).withColumn("ok", is_random_uuid(F.col("k")))
    r = out.first()
    assert r.v == (
        "Invoice(invoiceno=I04, pono=null, invoicevendorname=Acme, invoicedate=03/01/2019, "
        "invoicerecvddate=03-02-2020, payingorg=null, invoicestatusdesc=Pending, approveddate=null, "
        "invoicetotal=null, paidamt=null, invoicematchstatusdesc=null, createdate=null, org=null, "
        "distributionprofile=null, projectdesc=null, projectcode=null, fullapliabilityglacct=null)"
    )
    assert r.ok is True
    assert spark.range(1).select(is_random_uuid(F.lit("not-a-uuid")).alias("x")).first().x is False


def test_month_lag_rule_equals_calendar_rule(spark):
    from apflow.functions.dates import is_late_by_calendar

    pairs = spark.range(731).select(F.date_add(F.lit("2019-01-01").cast("date"), F.col("id").cast("int")).alias("i"))
    pairs = pairs.select("i", F.explode(F.sequence(F.lit(300), F.lit(430))).alias("k")).select(
        "i", F.date_add("i", F.col("k")).alias("r")
    )
    differ = pairs.where(is_late(F.col("r"), F.col("i")) != is_late_by_calendar(F.col("r"), F.col("i")))
    assert pairs.count() == 731 * 131
    assert differ.count() == 0


def test_dates_at_the_edges_of_the_calendar(spark):
    texts = ["03/07/300000", "01/01/5881580", "12/31/5881579", "02/29/1900", "02/29/2000", "04/31/2021", "00/10/2021"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    days = df.select(F.year(parse_date(F.col("t"))).alias("y")).collect()
    assert [r.y for r in days] == [300000, None, 5881579, None, 2000, None, None]
