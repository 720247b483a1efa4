"""Build a prefix trie of conversation turns and measure the savings from prefix sharing."""
