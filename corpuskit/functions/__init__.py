"""Column expressions: path layout rules, text decoding, tokenizing and keys."""
