"""Composite jobs: the two studies, the incremental runs and the named queries."""
