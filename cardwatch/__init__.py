"""A card-transaction warehouse and fraud report on Apache Spark."""

__version__ = "0.1.0"
