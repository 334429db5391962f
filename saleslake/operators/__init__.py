"""Lazy DataFrame operators: cleaning, metrics, reports, quality, feed analysis."""
