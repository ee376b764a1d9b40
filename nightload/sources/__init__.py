"""Readers and writers: warehouse tables, delimited feeds and run-scoped sinks."""
