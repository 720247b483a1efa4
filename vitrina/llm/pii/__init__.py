"""PII detection and redaction: fixed patterns, and a semi-Markov CRF for what they miss."""
