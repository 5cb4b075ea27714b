"""Detect benchmark items in training documents using SimHash fingerprints of item-sized windows."""

from routeloom.llm.decontamination.leaks import drop_contaminated, mark_leaks
from routeloom.llm.decontamination.matching import WindowMatching

__all__ = ["WindowMatching", "drop_contaminated", "mark_leaks"]
