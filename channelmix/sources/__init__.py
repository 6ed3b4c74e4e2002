"""Landed inputs, raw extracts and the table store that raw tables and marts live in."""

from channelmix.sources.google import flatten_google_results, google_results_with_fetch
from channelmix.sources.landed import (
    read_google_batches,
    read_google_batches_json,
    read_meta_pages,
    read_meta_pages_json,
    read_order_export,
)
from channelmix.sources.meta import flatten_meta_insights, meta_action_values, meta_records_with_fetch
from channelmix.sources.orders import ContractError, enforce_contract, parse_order_export, read_orders_csv
from channelmix.sources.tables import TableStore, shared_folder
from channelmix.sources.window import date_window, resolve_window

__all__ = [
    "ContractError",
    "TableStore",
    "date_window",
    "enforce_contract",
    "flatten_google_results",
    "flatten_meta_insights",
    "google_results_with_fetch",
    "meta_action_values",
    "meta_records_with_fetch",
    "parse_order_export",
    "read_google_batches",
    "read_google_batches_json",
    "read_meta_pages",
    "read_meta_pages_json",
    "read_order_export",
    "read_orders_csv",
    "resolve_window",
    "shared_folder",
]
