"""Pipelines for university documents: teachers, their courses and the timetable."""
