"""Timetable transformations: schedule facts, service calendars and station hierarchies."""
