"""Batch jobs that read and write folders and tables. Each is safe to rerun after an interruption."""
