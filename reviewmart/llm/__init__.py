"""Preparation of training text: deduplication, decontamination, filters, archives and packing."""
