"""SQL expression builders and small row-level helpers."""
