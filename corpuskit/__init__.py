"""Spark jobs for labelled text corpora: packing small files, counting
documents and words per class, streaming updates and a naive Bayes model."""
