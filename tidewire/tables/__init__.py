"""Output tables with atomic, idempotent writes."""
