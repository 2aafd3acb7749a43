"""Incrementally updated tables with idempotent, crash-safe loads."""
