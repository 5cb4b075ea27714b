"""Packing of token ids into fixed-length training sequences using best-fit decreasing."""

from routeloom.llm.packing.sequences import as_matrices, pack_documents, write_packed
from routeloom.llm.packing.tokenizing import Vocabulary, read_vocabulary

__all__ = [
    "Vocabulary",
    "as_matrices",
    "pack_documents",
    "read_vocabulary",
    "write_packed",
]
