"""Relational operators of the holdings jobs; each is a lazy DataFrame transform."""
