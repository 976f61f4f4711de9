"""Data sources and storage: inputs, the message topic, tables and the archive."""
