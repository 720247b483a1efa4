"""Ticket sales and revenue reports."""
