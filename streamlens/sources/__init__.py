"""Readers for topic captures, live topics and the product catalog."""
