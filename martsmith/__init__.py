"""martsmith: order and supply data marts, audits and reports on Apache Spark."""

__version__ = "0.1.0"
