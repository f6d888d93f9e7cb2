"""Order analytics on Spark.

Raw cart, user and catalogue snapshots are checked, enriched into nested order
documents, scaled out deterministically, and turned into an order table and a
customer table that are published as snapshots or merged into a warehouse by key.
Every step is a DataFrame transformation; rows never pass through the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
