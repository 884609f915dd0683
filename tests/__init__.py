"""Test suite for panelcast."""
