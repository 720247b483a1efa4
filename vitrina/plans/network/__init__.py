"""Cross-museum comparisons and network analysis."""
