"""Invoice link components against a brute-force union-find; names; the rejection-risk model."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from apflow.operators import links
from apflow.operators.components import connected_components
from apflow.operators.links import invoice_link_components
from apflow.operators.names import cluster_key, vendor_name_clusters
from apflow.operators.risk import holdout_auc, score_open_invoices
from apflow.sources.extracts import read_table, typed_invoices


def union_find_components(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for inv, po in pairs:
        if inv is None:
            continue
        parent.setdefault(("i", inv), ("i", inv))
        if po is not None:
            parent.setdefault(("p", po), ("p", po))
            a, b = find(("i", inv)), find(("p", po))
            if a != b:
                parent[a] = b
    groups = collections.defaultdict(list)
    for node in parent:
        if node[0] == "i":
            groups[find(node)].append(node[1])
    out = {}
    for members in groups.values():
        smallest = min(members, key=lambda s: s.encode("utf-8"))
        for m in members:
            out[m] = (smallest, len(members))
    return out


def test_components_small_graph(spark):
    # A chain through shared orders and a shared invoice number, a placeholder order, and loners.
    pairs = [("B", "P1"), ("A", "P1"), ("A", "P2"), ("C", "P2"), ("D", None), ("E", "N/A"), ("F", "N/A"),
             ("G", "P3"), ("G", "P3"), (None, "P3"), ("h", "P4"), ("H", "P4")]
    raw = spark.createDataFrame(pairs, "InvoiceNo string, PONo string")
    got = {r.invoiceno: (r.component, r.component_invoices) for r in invoice_link_components(raw).collect()}
    assert got == union_find_components(pairs)
    assert got["C"] == ("A", 3) and got["F"] == ("E", 2) and got["h"] == ("H", 2)


def test_only_orders_that_share_an_invoice_are_searched(spark, monkeypatch):
    searched = []

    def search(edges, a, b):
        searched.extend(tuple(r) for r in edges.select(a, b).collect())
        return connected_components(edges, a, b)

    monkeypatch.setattr(links, "connected_components", search)
    pairs = [(f"I{i}", f"P{i // 3}") for i in range(30)] + [("I0", "P5"), ("I0", "P5"), ("P1", None)]
    got = links.invoice_link_components(spark.createDataFrame(pairs, "InvoiceNo string, PONo string"))
    assert {r.invoiceno: (r.component, r.component_invoices) for r in got.collect()} == union_find_components(pairs)
    assert set(searched) == {("P0", "P5")}


def test_components_match_brute_force_on_odd_rows(spark, odd_dir):
    raw = read_table(spark, odd_dir, "ap_invoices")
    got = {r.invoiceno: (r.component, r.component_invoices) for r in invoice_link_components(raw).collect()}
    assert got == union_find_components([(r.InvoiceNo, r.PONo) for r in raw.select("InvoiceNo", "PONo").collect()])


def test_cluster_key_folds_spellings(spark):
    names = ["Acme Corp", "ACME CORP.", " acme corp", "Acme", "Café & Co Ltd", "Cafe and Co", "Zed GmbH"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    keys = [r.k for r in df.select(cluster_key(F.col("n")).alias("k")).collect()]
    assert keys == [*["acme corp"] * 3, "acme", "cafe and co ltd", "cafe and co", "zed gmbh"]
    clusters = vendor_name_clusters(spark.createDataFrame([(n,) for n in names], "InvoiceVendorName string"))
    assert clusters.where(F.col("cluster_key") == "acme corp").count() == 3


def test_risk_model_beats_chance_on_held_out_invoices(spark, mid_dir):
    typed = typed_invoices(read_table(spark, mid_dir, "ap_invoices"))
    assert holdout_auc(typed) > 0.55
    scored = score_open_invoices(typed)
    assert scored.where((F.col("rejection_risk") < 0) | (F.col("rejection_risk") > 1)).count() == 0
    assert scored.count() > 0


def test_names_keep_words_and_legal_forms_apart(spark):
    names = ["Acme\tCorp", "Acme\u00a0Corp.", "Acme Corporation", "Zelquist Catering GmbH", "Zelquist Catering Inc", "Bo L.L.C.", "Bo LLC", "--"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    keys = [r.k for r in df.select(cluster_key(F.col("n")).alias("k")).collect()]
    assert keys == ["acme corp"] * 3 + ["zelquist catering gmbh", "zelquist catering inc", "bo llc", "bo llc", None]


def test_long_chain_of_links_settles(spark):
    rows = [(f"I{i:05d}", f"P{i + d:05d}") for i in range(3000) for d in (0, 1)]
    got = invoice_link_components(spark.createDataFrame(rows, "InvoiceNo string, PONo string"))
    assert got.select("component", "component_invoices").distinct().collect() == [("I00000", 3000)]
    assert got.count() == 3000


def test_risk_model_takes_totals_that_are_not_finite(spark, small_dir):
    typed = typed_invoices(read_table(spark, small_dir, "ap_invoices"))
    odd = F.when(F.rand(1) < 0.1, float("inf")).when(F.rand(2) < 0.1, float("nan")).otherwise(F.col("invoicetotal"))
    scored = score_open_invoices(typed.withColumn("invoicetotal", odd))
    assert scored.where(F.col("rejection_risk").between(0, 1)).count() == scored.count() > 0
