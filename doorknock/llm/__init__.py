"""Operators for preparing training text: scoring, filtering, deduplication, mixing and sharding of a documents table."""
