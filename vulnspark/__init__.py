"""Load, validate and analyse software vulnerability (CVE) records with Spark."""

__version__ = "0.1.0"
