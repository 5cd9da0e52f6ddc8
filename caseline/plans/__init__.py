"""Whole jobs built from the operators: weekly and catch-up runs, all-feed runs, backfill,
per-feed rule lists, and one runnable job per query in ``plans.jobs``."""
