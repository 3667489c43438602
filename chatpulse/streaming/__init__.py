"""Structured Streaming query helpers and stateful operators."""
