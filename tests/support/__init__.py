"""Shared test helpers for building small inputs and comparing results."""
