"""The raw layer: the latest record for each timetable key and live report."""
