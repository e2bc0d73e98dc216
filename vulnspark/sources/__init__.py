"""Data sources and sinks: input folders, the store, the landing folder and databases."""
