"""tickerlake: market-snapshot analytics on Spark.

Ingests periodic snapshots of priced, ranked coins, keeps the last observation
per coin per day, builds a star schema with a type-2 rank history, publishes a
latest-day summary view, and derives dashboard datasets and commentary prompts.
Every step is a DataFrame transformation, so Catalyst plans it and the cluster
runs it; nothing is gathered on the driver.
"""

__all__ = ["schemas"]
