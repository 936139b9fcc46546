"""Pre-load validation, post-load audits and source-to-warehouse reconciliation."""
