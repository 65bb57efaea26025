"""Reusable DataFrame transforms that the named jobs are built from."""
