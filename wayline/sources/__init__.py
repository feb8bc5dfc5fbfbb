"""Readers and writers: declared-schema table loading, profile landing, manifest parsing, sinks."""
