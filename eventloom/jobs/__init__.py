"""Batch jobs that write tables. Each can be interrupted or rerun without corrupting existing output."""
