"""Preparing text, chat and vector corpora for model training."""
