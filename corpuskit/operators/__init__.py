"""DataFrame operators: per-document work, counting, sketches, change merging,
the naive Bayes model and size-checked joins."""
