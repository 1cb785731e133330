"""Column expressions: parsing, predicates, labels, seeded randomness and exact sums."""
