"""Preparing text for language-model training: filters, duplicate search, mixing and packing."""
