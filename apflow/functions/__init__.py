"""Column expressions for invoice text: amounts, dates, statuses and record text.

Each function takes and returns a ``Column`` built from Spark's built-in
expressions, so it stays inside whole-stage code generation.
"""

from apflow.functions.amounts import parse_amount
from apflow.functions.dates import is_late, lag_days, month_lag, parse_date, receipt_lag_years
from apflow.functions.records import is_random_uuid, message_key, record_text
from apflow.functions.status import KNOWN_STATUSES, net_contribution
from apflow.functions.text import strip_space

__all__ = [
    "KNOWN_STATUSES",
    "is_late",
    "is_random_uuid",
    "lag_days",
    "message_key",
    "month_lag",
    "net_contribution",
    "parse_amount",
    "parse_date",
    "receipt_lag_years",
    "record_text",
    "strip_space",
]
