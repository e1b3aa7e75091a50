"""End-to-end pipelines from raw sources to published results."""
