"""Common Spark utilities: bounded collects and broadcasts, and shared working directories."""
