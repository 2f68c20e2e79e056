"""Sources and sinks: conform raw extracts, check them, store and publish tables."""

from .loaders import (LOADERS, TABLES, apply_defaults, extract_path, load_all,
                      load_assignments, load_constituents, load_engagements,
                      load_external_giving, load_gifts, load_table, read_extract,
                      with_fiscal_year, with_full_name)

__all__ = [
    "LOADERS", "TABLES", "apply_defaults", "extract_path", "load_all", "load_assignments",
    "load_constituents", "load_engagements", "load_external_giving", "load_gifts",
    "load_table", "read_extract", "with_fiscal_year", "with_full_name",
]

from .quality import (check_constraints, latest_constituent_records,
                      latest_per_key, orphan_child_rows, repeated_keys_report, split_invalid, stored_row_counts)
from .tables import read_table, replace_table, store_and_read
from .upsert import merge_constituents, merge_gift_batch, upsert_latest

__all__ += [
    "check_constraints", "stored_row_counts", "latest_constituent_records", "latest_per_key",
    "orphan_child_rows", "repeated_keys_report", "split_invalid", "read_table", "replace_table",
    "store_and_read", "merge_constituents", "merge_gift_batch", "upsert_latest",
]
