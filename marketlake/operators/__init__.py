"""Reusable operators: rollups, feature steps, lookups, checks and sketches."""
