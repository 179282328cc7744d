"""Typed sources: raw holdings tables, masters, lookups and CSV lookups."""
