"""Artwork maintenance: plans, completed maintenance and the employees who performed it."""
