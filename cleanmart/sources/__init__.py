"""Data sources and sinks: input tables, incoming files and persisted tables."""
