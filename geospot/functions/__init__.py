"""Column expressions and SQL functions for geometry text, pickup times and scores."""
