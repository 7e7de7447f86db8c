"""Structured Streaming jobs. Each processes all available data, writes its results and stops."""
