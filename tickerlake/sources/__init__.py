"""Readers, parsers and table sinks."""
