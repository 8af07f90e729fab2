"""Data sources (topics, files and relational tables) and user-declared schemas."""
