"""Approximate nearest neighbour search over balanced posting lists (based on SPANN, Chen et al., 2021)."""

from routeloom.llm.neighbours.index import IndexSettings, PostingIndex, build_index
from routeloom.llm.neighbours.saving import load_index, save_index
from routeloom.llm.neighbours.searching import measure_recall, search

__all__ = [
    "IndexSettings",
    "PostingIndex",
    "build_index",
    "load_index",
    "measure_recall",
    "save_index",
    "search",
]
