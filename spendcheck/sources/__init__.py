"""Sources and sinks: landed award pages, the ledger tables, and result tables."""

from spendcheck.sources.award_pages import (
    BRONZE_COLUMNS,
    PAGE_SCHEMA,
    flatten_award_pages,
    page_manifest,
    read_award_pages,
    snake_case_columns,
)
from spendcheck.sources.tables import (
    INPUT_TABLES,
    LEDGER_TABLES,
    checkpoint_dir,
    materialize,
    ordered_preview,
    output_root,
    read_catalog_table,
    read_table,
    read_tables,
    table_row_counts,
    write_table,
)

__all__ = [
    "BRONZE_COLUMNS",
    "INPUT_TABLES",
    "LEDGER_TABLES",
    "PAGE_SCHEMA",
    "checkpoint_dir",
    "flatten_award_pages",
    "materialize",
    "ordered_preview",
    "output_root",
    "page_manifest",
    "read_award_pages",
    "read_catalog_table",
    "read_table",
    "read_tables",
    "snake_case_columns",
    "table_row_counts",
    "write_table",
]
