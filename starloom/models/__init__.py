"""Models for the published tables, each defined as a DataFrame transformation."""
