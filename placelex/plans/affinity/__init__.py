"""Affinity analysis: word co-occurrence, city similarity and group similarity."""
