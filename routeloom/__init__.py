"""Public-transport analytics on Spark: service metrics computed from timetables and real-time departures."""

__version__ = "0.1.0"
