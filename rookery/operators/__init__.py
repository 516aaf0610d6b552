"""Reusable DataFrame operators that the federation jobs are built from."""
