"""Skew-tolerant DataFrame operators with no event- or city-specific logic."""
