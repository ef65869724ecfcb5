"""Data sources and sinks: input tables, the code host, stored tables and scratch space."""
