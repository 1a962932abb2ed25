"""Readers for every input, each with an explicit schema."""
