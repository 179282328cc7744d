"""Incremental maintenance: streamed report upserts and panel quarter refreshes."""
