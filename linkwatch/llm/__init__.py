"""Preparing text corpora for training language models: cleaning, filtering, deduplication, tokenising, scoring."""
