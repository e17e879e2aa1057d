"""Batch jobs that write tables or models and are safe to rerun after an interruption."""
