"""Tests for the corpus operators. All texts, pages and addresses used here are synthetic."""
