"""Tests for the corpus operators. All texts, pages and vectors they build are synthetic."""
