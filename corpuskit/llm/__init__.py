"""Preparing documents for language-model training: deduplication, filtering,
decontamination, mixing, sharding and token output, all as Spark jobs."""
