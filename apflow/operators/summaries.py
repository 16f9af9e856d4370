"""Daily summaries from which any period's invoice count and usual totals can be told.

A day keeps two sketches: one of its invoice numbers, which counts a number that
occurs on several days once, and one of its totals, which gives quantiles.  Both can
be merged, so a period of any length is answered from one small row a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apflow.functions.dates import parse_date

#: Size of the number sketch (base-2 logarithm; about 0.8% error) and of the totals sketch (about 0.4% of all ranks).
NUMBERS, TOTALS = 14, 800
PERIODS = ("month", "quarter", "year")


def daily_summaries(typed: DataFrame) -> DataFrame:
    """One row for each invoice date: ``day``, both sketches, and how many finite totals the second holds."""
    total = F.col("invoicetotal")
    finite = F.when((F.abs(total) < float("inf")) & ~F.isnan(total), total)
    dated = typed.select(parse_date(F.col("invoicedate")).alias("day"), "invoiceno", finite.alias("total"))
    return (
        dated.where("day is not null")
        .groupBy("day")
        .agg(
            F.hll_sketch_agg("invoiceno", NUMBERS).alias("numbers"),
            F.kll_sketch_agg_double("total", TOTALS).alias("totals"),
            F.count("total").alias("n"),
        )
    )


def summarize_periods(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Estimates for each row of ``periods`` (``period_kind``, ``first_day``, ``last_day``) that has a summarized day.

    ``est_invoices`` is the number of different invoice numbers; ``est_median`` and ``est_p90`` are NULL without a total.
    """
    inside = summaries.join(periods, F.col("day").between(F.col("first_day"), F.col("last_day")))
    return _estimated(inside)


def summarize_calendar(summaries: DataFrame) -> DataFrame:
    """The same for every calendar month, quarter and year with a summarized day."""
    kinds = F.array(*[F.struct(F.lit(p).alias("period_kind"), F.to_date(F.date_trunc(p, "day")).alias("first_day")) for p in PERIODS])
    return _estimated(summaries.select("*", F.inline(kinds)))


def _estimated(days: DataFrame) -> DataFrame:
    merged = days.groupBy("period_kind", "first_day").agg(
        F.hll_union_agg("numbers").alias("numbers"),
        F.kll_merge_agg_double(F.when(F.col("n") > 0, F.col("totals")), TOTALS).alias("totals"),
        F.sum("n").alias("n"),
    )
    quantiles = [F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("totals", F.lit(q))) for q in (0.5, 0.9)]
    return merged.select(
        "period_kind",
        "first_day",
        F.hll_sketch_estimate("numbers").cast("double").alias("est_invoices"),
        quantiles[0].alias("est_median"),
        quantiles[1].alias("est_p90"),
    )
