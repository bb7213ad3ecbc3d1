"""Review classification, table profiling and model monitoring on Apache Spark."""

__version__ = "0.2.0"
