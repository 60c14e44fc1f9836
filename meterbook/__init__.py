"""Configuration ledgers and change audits for metered factory sites, built on Apache Spark."""

__version__ = "0.1.0"
