"""Approximate statistics computed from bounded-size summaries."""
