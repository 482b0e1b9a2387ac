"""Composed jobs: the incremental load, serving refresh and their reports."""
