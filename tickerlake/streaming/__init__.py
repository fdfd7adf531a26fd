"""Structured Streaming jobs over landed files.

Each job reads a folder (or file) of Parquet landings as a file stream with a
declared schema and keeps its progress in a checkpoint folder. Sinks are
idempotent per micro-batch, so a batch replayed after a failure rewrites
what it wrote before instead of adding to it.
"""
