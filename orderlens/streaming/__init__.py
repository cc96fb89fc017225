"""Incremental, restartable versions of the batch metrics."""
