"""Batch jobs that read inputs, write outputs and can be rerun after an interruption."""
