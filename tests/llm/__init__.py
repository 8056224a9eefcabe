"""Tests for the corpus operators. All inline sample texts are synthetic."""
