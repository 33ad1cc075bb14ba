"""Shared utilities for the text operators: Arrow batch processing, word hashing, integer packing."""
