"""Preparing text for language-model training: cleaning, deduplication, mixing, scoring and encoding."""
