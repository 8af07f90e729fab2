"""Emotion classifiers and models trained on messages with Spark."""
