"""Relational building blocks: deduplication, lookups, keys, type-2 history."""
