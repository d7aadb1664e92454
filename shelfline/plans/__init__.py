"""Batch jobs that write persistent tables. Every job is safe to rerun after an interruption."""
