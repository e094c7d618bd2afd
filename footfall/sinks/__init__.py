"""Sinks: result collections (one document per result row)."""
