"""Shared utilities for corpus operators: text arrays, packed shuffles, I/O, joins and fitting."""
