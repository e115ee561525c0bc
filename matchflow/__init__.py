"""Loading, refining and analysing doubles racket-sport match data on Apache Spark."""

__version__ = "0.1.0"
