"""Inputs and outputs: declared schemas, table readers, the snapshot store and ingestion."""
