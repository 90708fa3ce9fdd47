"""stepflow: gap-free rate and volume timelines from overlapping interval records, on Spark."""

__version__ = "0.1.0"
