"""Reusable DataFrame operators: keys, reshaping, latest rows, graph components."""
