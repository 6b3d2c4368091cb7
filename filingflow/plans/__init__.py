"""Restartable end-to-end batch jobs that read inputs and write outputs."""
