"""Readers for the inputs: Parquet tables, timetable archives and polled JSON documents."""
