"""Structured Streaming jobs.

Each job takes a stream and returns a writer with its checkpoint location set. `run_available` processes
all available input and stops. To keep a job running, set a trigger on the writer and start it instead.
"""
