"""Structured Streaming jobs over the ledger and incoming sheets."""
