"""Exact substring deduplication using a sparse suffix sort with hash-based comparison."""

from routeloom.llm.repeats.passages import remove_repeats

__all__ = ["remove_repeats"]
