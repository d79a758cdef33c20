"""Structured Streaming forms of the silver and gold refresh."""

__all__ = []
