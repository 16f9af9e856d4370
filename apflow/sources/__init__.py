"""Reading invoice extracts and writing results to their sinks."""
