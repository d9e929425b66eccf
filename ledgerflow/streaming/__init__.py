"""Structured Streaming jobs: continuous ledgers, alerts, storage and invoices."""
