"""Readers of the raw inputs and writers of staged tables."""
