"""Redaction of personal data (PII) and of terms that could disclose it."""

from routeloom.llm.personal_data.sanitising import DisclosurePolicy, sanitise

__all__ = ["DisclosurePolicy", "sanitise"]
