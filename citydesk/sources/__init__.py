"""Readers and writers: raw tables, API pages, the calendar."""
