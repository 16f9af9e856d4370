"""Controls over vendors, totals and periods against plain Python over the same rows."""

from __future__ import annotations

import datetime
import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from apflow.functions.dates import parse_date
from apflow.operators import history, lookalikes, medians, payables, summaries
from apflow.operators.names import cluster_key
from apflow.plans import reports
from apflow.schema import INVOICE_FIELDS
from apflow.sources.extracts import read_table
from tests.compare import _norm, rows_of


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_near_keys_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    register = {"".join(rng.choice("abc d") for _ in range(rng.randrange(1, 24))) + rng.choice(["", " ltd", " inc"]) for _ in range(250)}
    names = set()
    for key in register:
        letters = list(key)
        for _ in range(rng.randrange(1, 7)):
            at = rng.randrange(len(letters) + 1)
            letters[at : at + rng.randrange(2)] = rng.choice(["", "a", "x"])
        names.add("".join(letters) or "a")
    names -= register
    found = lookalikes.near_keys(*[spark.createDataFrame([(x,) for x in s], f"{c} string") for s, c in ((names, "invoiced"), (register, "registered"))])
    want = {(a, b, edits(a, b)) for a in names for b in register}
    assert {(r.invoiced, r.registered, r.distance) for r in found.collect()} == {w for w in want if 5 * w[2] <= max(len(w[0]), len(w[1]))}


def test_few_small_keys_are_compared_in_many_tasks(spark):
    """Keys take little space however many pairs meet, so Spark must not merge their partitions by size."""
    names, register = (spark.createDataFrame([("acme plumbing ltd",)], f"{c} string") for c in ("invoiced", "registered"))
    near = lookalikes.near_keys(names, register)
    assert [r.distance for r in near.collect()] == [0]
    assert near._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_NUM") >= 2


def test_lookalikes_of_unregistered_vendors(spark):
    raw = spark.createDataFrame([("Skoda Ltd",), ("Skodda Works Ltd",), ("skodda works ltd",), (None,), ("--",), ("Skodda Works Ltd",)], "InvoiceVendorName string")
    register = spark.createDataFrame([("V1", "Škoda Limited"), ("V2", "ŠKODA Works, Ltd."), ("V3", "Skoda-Works Ltd"), ("V4", None)], "vendor_code string, vendor_name string")
    found = lookalikes.vendor_register_lookalikes(raw, register)
    assert rows_of(found) == Counter({(n, *v, 1): 1 for n in ("Skodda Works Ltd", "skodda works ltd") for v in (("V2", "ŠKODA Works, Ltd."), ("V3", "Skoda-Works Ltd"))})


def test_accents_fold_in_both_unicode_spellings(spark):
    spellings = ["Škoda", "Skoda", "S\u030ckoda", "ŠKODA"], ["Caf\u00e9s", "Cafe\u0301s", "cafes"], ["Łódź", "Lodz"]
    for same in spellings:
        found = spark.createDataFrame([(n,) for n in same], "n string").select(cluster_key(F.col("n")).alias("k")).distinct()
        assert found.count() == 1


@pytest.mark.parametrize("whole", [10_000, 5])
def test_medians_are_exact_for_small_and_large_groups(spark, monkeypatch, whole):
    monkeypatch.setattr(medians, "SORTED_WHOLE", whole)
    rng = random.Random(9)
    sizes = {"a": 1, "b": 2, "c": 7, "same": 900, "large": 9_000, "even": 8_998} if whole > 5 else {"large": 9_001, "even": 9_002, "same": 9_000}
    groups = {g: [1.5 if g == "same" else rng.choice([rng.gauss(0, 1), 0.25]) for _ in range(n)] for g, n in sizes.items()}
    rows = spark.createDataFrame([(g, x) for g, xs in groups.items() for x in [*xs, None]], "g string, x double")
    found = {r.g: (r.median, r.n) for r in medians.exact_median(rows, "g", F.col("x")).collect()}
    assert found == {g: (statistics.median(xs), len(xs)) for g, xs in groups.items()}


def with_keys(typed):
    return typed.withColumns({"_key": cluster_key(F.col("invoicevendorname")), "_date": parse_date(F.col("invoicedate"))})


@pytest.fixture(scope="module")
def distinct_invoices(spark, odd_dir):
    """Different invoices of the odd tables, with vendor key and parsed date."""
    return with_keys(reports.typed_invoices(spark, odd_dir).distinct()).collect()


def test_unusual_totals(spark, odd_dir, distinct_invoices):
    vendors = defaultdict(list)
    for r in distinct_invoices:
        if r["_key"] and r.invoicetotal is not None and math.isfinite(r.invoicetotal):
            vendors[r["_key"]].append(r)
    want = Counter()
    for rows in vendors.values():
        middle = statistics.median(r.invoicetotal for r in rows)
        spread = statistics.median(abs(r.invoicetotal - middle) for r in rows)
        if len(rows) >= 20:
            want.update(r.invoiceno for r in rows if abs(r.invoicetotal - middle) > 20 * spread)
    found = reports.unusual_invoice_totals(spark, odd_dir)
    assert found.columns == [*INVOICE_FIELDS, "vendor_median", "vendor_spread"]
    assert want and Counter(r.invoiceno for r in found.collect()) == want


def test_missing_months(spark, odd_dir, distinct_invoices):
    months = defaultdict(lambda: defaultdict(list))
    for r in distinct_invoices:
        if r["_key"] and r["_date"]:
            months[r["_key"]][r["_date"].year * 12 + r["_date"].month - 1].append(r.invoicetotal)
    want = Counter()
    for vendor, by_month in months.items():
        for m in range(2017 * 12, 2024 * 12 + 6):
            if m not in by_month and all(m - i in by_month for i in range(1, 7)):
                totals = [t for i in range(1, 7) for t in by_month[m - i] if t is not None]
                want[(vendor, datetime.date(m // 12, m % 12 + 1, 1), _norm(sum(totals) / 6, 4) if totals else None)] += 1
    assert want and rows_of(reports.missing_invoice_accruals(spark, odd_dir), 4) == want


def test_periods_from_daily_summaries(spark, odd_dir):
    rows = with_keys(reports.typed_invoices(spark, odd_dir)).where("_date is not null").collect()
    periods = defaultdict(list)
    for r in rows:
        d = r["_date"]
        for kind, first in (("month", d.replace(day=1)), ("quarter", d.replace(month=(d.month - 1) // 3 * 3 + 1, day=1)), ("year", d.replace(month=1, day=1))):
            periods[kind, first].append(r)
    found = {(r.period_kind, r.first_day): r for r in reports.period_invoice_summaries(spark, odd_dir).collect()}
    assert set(found) == set(periods)
    for period, held in periods.items():
        check_period(found[period], held)
    first, last = datetime.date(2020, 2, 10), datetime.date(2021, 5, 3)
    asked = spark.createDataFrame([("own", first, last)], "period_kind string, first_day date, last_day date")
    daily = summaries.daily_summaries(reports.typed_invoices(spark, odd_dir))
    check_period(summaries.summarize_periods(daily, asked).first(), [r for r in rows if first <= r["_date"] <= last])


def check_period(found, held):
    numbers = len({r.invoiceno for r in held if r.invoiceno is not None})
    assert abs(found.est_invoices - numbers) <= max(1, 0.05 * numbers)
    totals = sorted(r.invoicetotal for r in held if r.invoicetotal is not None and math.isfinite(r.invoicetotal))
    for value, share in ((found.est_median, 0.5), (found.est_p90, 0.9)):
        if not totals:
            assert value is None
            continue
        ranks = [i for i, t in enumerate(totals, 1) if t == value]
        assert ranks and ranks[0] - 0.02 * len(totals) - 1 <= share * len(totals) <= ranks[-1] + 0.02 * len(totals) + 1


def day(n: int) -> datetime.datetime:
    return datetime.datetime(2024, 7, n)


def test_invoices_as_held_when_billed(spark):
    version = "invoiceno string, invoicestatusdesc string, invoicetotal double, valid_from timestamp"
    versions = [("A", "Pending", 1.0, None), ("A", "Approved", 1.0, day(5)), ("A", "Paid-in-Full", None, day(9)), ("B", None, float("nan"), day(5))]
    billed = [("f", i, *r) for i, r in enumerate([
        (day(1), "A", "Pending", 1.0), (day(5), "A", "Approved", 1.0), (day(8), "A", "Approved", 2.0), (day(30), "A", "Paid-in-Full", None),
        (day(4), "B", None, 1.0), (day(6), "B", None, float("nan")), (day(6), "C", None, None), (day(6), None, None, None), (day(6), "a", None, None),
    ])]
    rows = spark.createDataFrame(billed, "file_name string, line_no int, delivered_at timestamp, invoiceno string, invoicestatusdesc string, invoicetotal double")
    found = {r.line_no: (r.held_from, r.held_status, r.finding) for r in history.invoices_as_held(rows, spark.createDataFrame(versions, version)).collect()}
    none = (None, None, "unknown")
    assert found == {
        0: (None, "Pending", "same"), 1: (day(5), "Approved", "same"), 2: (day(5), "Approved", "differs"), 3: (day(9), "Paid-in-Full", "same"),
        4: none, 5: (day(5), None, "same"), 6: none, 7: none, 8: none,
    }


def test_branch_invoices_as_held_equal_a_search_through_all_versions(spark, odd_dir):
    versions = defaultdict(list)
    for v in reports.invoice_history(spark, odd_dir).collect():
        versions[v.invoiceno].append(v)
    found = reports.branch_invoices_as_held(spark, odd_dir).collect()
    assert len(found) == reports._taken(spark, odd_dir, "branch_deliveries").count()
    for r in found:
        held = [v for v in versions.get(r.invoiceno, []) if r.invoiceno and (v.valid_from is None or v.valid_from <= r.delivered_at) and (v.valid_to is None or v.valid_to > r.delivered_at)]
        assert len(held) <= 1 and (r.finding == "unknown") == (not held)
        assert not held or (r.held_from, r.held_status, _norm(r.held_total, 6)) == (held[0].valid_from, held[0].invoicestatusdesc, _norm(held[0].invoicetotal, 6))


def test_month_end_liabilities(spark, odd_dir):
    want = defaultdict(lambda: [0, 0.0])
    for v in reports.invoice_history(spark, odd_dir).collect():
        for month in range(7, 13):
            midnight = datetime.datetime(2024 + month // 12, month % 12 + 1, 1)
            in_force = (v.valid_from is None or v.valid_from < midnight) and (v.valid_to is None or v.valid_to >= midnight)
            if in_force and v.invoicestatusdesc in payables.OPEN_STATUSES and v.invoicetotal is not None:
                sums = want[(midnight - datetime.timedelta(days=1)).date(), v.fullapliabilityglacct]
                sums[0], sums[1] = sums[0] + 1, sums[1] + v.invoicetotal - (v.paidamt or 0)
    found = {(r.month_end, r.fullapliabilityglacct): r for r in reports.month_end_liabilities(spark, odd_dir).collect()}
    assert set(found) == set(want)
    for key, (n, total) in want.items():
        assert found[key].open_invoices == n and (found[key].liability == pytest.approx(total, abs=0.011) or math.isnan(total))


def test_payment_proposal(spark, odd_dir, distinct_invoices):
    register = read_table(spark, odd_dir, "vendor_register").select(cluster_key(F.col("vendor_name")).alias("k"), "on_hold").collect()
    known, held = {r.k for r in register if r.k}, {r.k for r in register if r.k and r.on_hold}
    twice = {(r.invoiceno, r.invoicevendorname, r.invoice_date, r.invoicetotal) for r in reports.double_billed_invoices(spark, odd_dir).where("source_system = 'ap'").collect()}
    settled = Counter((r.invoiceno, r["_key"]) for r in distinct_invoices if r.invoicestatusdesc in ("Approved", "Paid-in-Full"))
    want = Counter()
    for r in distinct_invoices:
        if r.invoicestatusdesc == "Approved":
            owed = None if r.invoicetotal is None else r.invoicetotal - (r.paidamt or 0)
            if owed is None or not math.isfinite(owed):
                decision = "no_amount"
            elif r["_key"] not in known or r["_key"] in held:
                decision = "vendor"
            elif r.invoiceno is not None and settled[r.invoiceno, r["_key"]] > 1:
                decision = "repeated"
            else:
                decision = "double_billed" if (r.invoiceno, r.invoicevendorname, r["_date"], r.invoicetotal) in twice else "pay"
            want[r.invoiceno, decision] += 1
    found = reports.payment_proposal(spark, odd_dir)
    assert found.columns == [*INVOICE_FIELDS, "owed", "decision"]
    assert Counter((r.invoiceno, r.decision) for r in found.collect()) == want


def test_payments_sum_by_vendor(spark):
    rows = [("a", "pay", 10.0), ("a", "pay", -4.0), ("a", "vendor", 9.0), ("b", "pay", 1.0), ("b", "pay", -1.0), ("c", "repeated", 5.0)]
    found = payables.vendor_payments(spark.createDataFrame(rows, "_key string, decision string, owed double"))
    assert rows_of(found) == Counter({("a", 2, 6.0): 1})
