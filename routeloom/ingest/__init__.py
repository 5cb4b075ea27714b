"""Ingestion of timetable archives and polled documents into storage and landing tables."""
