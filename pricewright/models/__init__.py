"""Regression model training, with batch and streaming scoring."""
