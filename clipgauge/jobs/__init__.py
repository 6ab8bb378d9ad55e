"""Batch jobs that write or maintain persisted outputs and are safe to rerun after an interruption."""
