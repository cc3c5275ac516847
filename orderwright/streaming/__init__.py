"""Structured Streaming jobs that keep the order table and dimensions current."""
