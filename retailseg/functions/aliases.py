"""Header alias resolution.

Raw sources name the same field in different ways ('Invoice', 'InvoiceNo.',
'Customer ID', 'Price'). A header's key is its text trimmed, lower-cased and
stripped of spaces and underscores; the first candidate whose key is present
wins, and when two headers share a key the later header counts.

This is plain Python over ``df.columns``: it decides the plan, it never
touches rows.
"""

from __future__ import annotations

from collections.abc import Sequence

CANONICAL = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)

# Candidate headers for each canonical invoice-line column, in priority order.
INVOICE_LINE_ALIASES: dict[str, tuple[str, ...]] = {
    "InvoiceNo": ("InvoiceNo", "Invoice", "InvoiceNo."),
    "StockCode": ("StockCode",),
    "Description": ("Description",),
    "Quantity": ("Quantity", "Qty"),
    "InvoiceDate": ("InvoiceDate",),
    "UnitPrice": ("UnitPrice", "Price"),
    "CustomerID": ("CustomerID",),
    "Country": ("Country",),
}

# Candidate headers of the dashboard's customer table.
CUSTOMER_ALIASES: dict[str, tuple[str, ...]] = {
    "CustomerID": ("CustomerID", "customer_id"),
    "RecencyDays": ("RecencyDays", "Recency", "recency_days"),
    "Frequency": ("Frequency", "Freq", "frequency_invoices"),
    "Monetary": ("Monetary", "MonetaryValue", "Revenue", "Spend", "monetary_value"),
}
SEGMENT_ALIASES = ("segment_name", "Segment")
CLUSTER_ALIASES = ("cluster", "label")

# Candidate headers of the dashboard's sales table.
SALES_ALIASES: dict[str, tuple[str, ...]] = {
    "CustomerID": ("CustomerID", "customer_id"),
    "InvoiceDate": ("InvoiceDate", "OrderDate"),
}
QUANTITY_ALIASES = ("Quantity", "qty")
UNIT_PRICE_ALIASES = ("UnitPrice",)
SALES_AMOUNT_ALIASES = ("Sales", "Revenue", "Amount", "Total")

# Exact renames of the customer RFM table for the segmentation step.
RFM_RENAMES = {
    "recency_days": "Recency",
    "frequency_invoices": "Frequency",
    "monetary_value": "Monetary",
}
RFM_REQUIRED = ("CustomerID", "Recency", "Frequency", "Monetary")


def header_key(name: str) -> str:
    """Comparison key of a header: trimmed, lower-cased, no spaces or underscores."""
    return name.strip().lower().replace(" ", "").replace("_", "")


def find_header(columns: Sequence[str], candidates: Sequence[str]) -> str | None:
    """The header that supplies the first present candidate, or None.

    When two headers share a key the later one counts.
    """
    by_key: dict[str, str] = {}
    for c in columns:
        by_key[header_key(c)] = c
    for cand in candidates:
        hit = by_key.get(header_key(cand))
        if hit is not None:
            return hit
    return None


def resolve_headers(
    columns: Sequence[str], aliases: dict[str, tuple[str, ...]]
) -> dict[str, str | None]:
    """Map each canonical name to the header supplying it (None when absent)."""
    return {name: find_header(columns, cands) for name, cands in aliases.items()}


class MissingColumnsError(ValueError):
    """Raised when required columns cannot be found under any known header."""


def require_headers(
    columns: Sequence[str],
    aliases: dict[str, tuple[str, ...]] = INVOICE_LINE_ALIASES,
    where: str = "input",
) -> dict[str, str]:
    """Resolve every canonical column or fail with one error listing all missing and found."""
    found = resolve_headers(columns, aliases)
    missing = [k for k, v in found.items() if v is None]
    if missing:
        raise MissingColumnsError(
            f"{where}: missing required columns {missing}; found columns {list(columns)}"
        )
    return {k: v for k, v in found.items() if v is not None}
