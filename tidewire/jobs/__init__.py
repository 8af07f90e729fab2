"""Batch jobs that write to a topic, a keyed table or the data lake."""
