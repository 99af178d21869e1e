"""Readers for landed tables and the download ledger."""
