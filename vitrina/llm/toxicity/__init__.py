"""Document toxicity scoring using ordinal regression on sparse text features."""
