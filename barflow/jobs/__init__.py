"""Batch jobs. Each writes its results to a given output directory and is safe to rerun."""
