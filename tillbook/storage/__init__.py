"""Result storage: shared scratch space and versioned table sets with atomic commits."""
