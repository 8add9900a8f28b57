"""Column expressions: predicates, text normalisation and calendar helpers."""
