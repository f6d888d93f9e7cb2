"""The jobs and queries, each a DataFrame plan over the tables."""
