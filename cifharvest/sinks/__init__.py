"""Writers: stored payloads, per-run datasets and the typed ledger.

Writes are ordered payloads, then datasets, then the ledger last, so a crash
between two writes never records an id whose file is missing.  Each run
rewrites only its own partitions (dynamic partition overwrite).
"""
