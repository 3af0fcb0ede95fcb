"""Readers, typed ingest, CSV exchange and table sinks."""

from keypool.sources.tables import Inputs, publish_view, read_inputs, read_table, save_table

__all__ = ["Inputs", "publish_view", "read_inputs", "read_table", "save_table"]
