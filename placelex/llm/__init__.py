"""Operators that turn a large text corpus into training data for language models."""

from placelex.session import register_module_by_value

register_module_by_value(__name__)
