"""Operators for preparing language-model training data: filtering, scanning,
de-duplicating, encoding, packing and sharding text corpora, as Spark jobs."""
