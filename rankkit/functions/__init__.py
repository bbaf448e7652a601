"""Column expressions: rating validity, seeded hashing, ranking metrics and tag text."""
