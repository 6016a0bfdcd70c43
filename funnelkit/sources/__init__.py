"""Scans with declared schemas, the work folder, and sinks that replace data safely."""
