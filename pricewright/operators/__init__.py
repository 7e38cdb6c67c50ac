"""Operators that read, clean, split, preprocess and summarise records of any schema."""
