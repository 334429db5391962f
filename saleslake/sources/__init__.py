"""Readers of the landed feeds and of the stored layers."""
