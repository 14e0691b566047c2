"""Data sources and sinks: schema definitions, readers, the CSV parser and the workspace."""
