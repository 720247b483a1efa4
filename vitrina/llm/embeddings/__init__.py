"""Near-duplicate embedding detection: prefilter by binary codes, verify by exact cosine."""
