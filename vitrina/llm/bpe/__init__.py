"""Byte-pair encoding (BPE) of a corpus, tokenizing repeated passages only once."""
