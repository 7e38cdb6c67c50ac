"""Shared utilities for the text operators: ragged arrays, word splitting, Arrow tasks and connected components."""
