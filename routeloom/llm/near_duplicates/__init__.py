"""Near-duplicate detection by Order MinHash, verified by banded alignment."""

from routeloom.llm.near_duplicates.classes import (
    drop_near_duplicates,
    near_duplicate_classes,
)
from routeloom.llm.near_duplicates.sketches import OrderMinHash

__all__ = ["OrderMinHash", "drop_near_duplicates", "near_duplicate_classes"]
