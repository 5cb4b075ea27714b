"""Dashboard reports over the timetable, the live reports and the marts."""
