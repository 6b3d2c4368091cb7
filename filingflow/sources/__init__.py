"""Readers that load tables, URLs, feed documents and ZIP archives as typed rows."""
