"""Data sources and sinks: tables, CSV folders, databases and scratch storage."""
