"""Daily advertising marts on Spark: from raw impression and event reports to audited tables."""

__version__ = "0.1.0"
