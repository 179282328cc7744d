"""Wiring: the versioned table store, the holdings job and its query entry points."""
