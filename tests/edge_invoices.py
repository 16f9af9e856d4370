"""A small hand-made invoice extract with the edge cases the analyses must handle.

The rows are made up for the tests: equal averages, a lone invoice, NULL
vendors, unparseable and two-digit-year dates, exact one-year lags,
month-end pairs, a repeated invoice number across vendors and a NULL total.
"""

from __future__ import annotations

from apflow.schema import EXTRACT_HEADERS

COLUMNS = ("InvoiceNo", "InvoiceVendorName", "InvoiceDate", "InvoiceRecvdDate", "InvoiceStatusDesc", "InvoiceTotal", "PaidAmt")

ROWS = [
    ("I01", "Acme", "01/15/2019", "01/15/2020", "Paid-in-Full", "100", "100"),
    ("I02", "Acme", "1/15/2019", "1/16/2020", "Paid-in-Full", "300", "300"),
    ("I03", "Acme", "02-28-2019", "02-29-2020", "Rejected", "200", "0"),
    ("I04", "Acme", "03/01/2019", "03-02-2020", "Pending", "1,200.50", None),
    ("I05", "Bolt", "01/01/2020", "01/01/2018", "Exception", "500", "0"),
    ("I06", "Bolt", "2019-03-07", "06/01/2021", "Paid-in-Full", "50", "50"),
    ("I07", "Core", "3-7-2019", "03/08/2020 10:15", "Paid-in-Full", "75", "75"),
    ("I08", None, "01/01/2019", "06/01/2020", "Paid-in-Full", "900", "900"),
    ("I09", None, "01/01/2019", None, "Paid-in-Full", "10", "10"),
    ("I10", "Dyne", "02/30/2019", "05/01/2021", "Pending", "1000", "0"),
    ("I11", "Dyne", "03/07/19", "03/08/2019", None, "-40", "0"),
    ("I05", "Echo", "01/01/2018", "06/01/2020", "Paid-in-Full", "20", "20"),
    ("I12", "Flux", "05/05/2019", "05/06/2019", "Paid-in-Full", None, None),
]


def edge_extract(spark):
    """The rows as a raw extract: all 17 header columns as text, the other ten NULL."""
    full = []
    for r in ROWS:
        d = dict(zip(COLUMNS, r))
        full.append(tuple(d.get(h) for h in EXTRACT_HEADERS))
    return spark.createDataFrame(full, ", ".join(f"{h} string" for h in EXTRACT_HEADERS))
