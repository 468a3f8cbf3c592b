"""Composed plans: lazy intermediates, ready-to-run jobs and writing pipelines."""
