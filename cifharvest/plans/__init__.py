"""Whole harvest plans over landed tables, and their runnable jobs."""
