"""Batch jobs that move data between lake layers. Every job is safe to rerun."""
