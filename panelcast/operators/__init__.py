"""Generic DataFrame operators over caller-specified columns, with no sales-specific logic."""
