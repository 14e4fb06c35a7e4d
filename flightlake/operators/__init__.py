"""Domain-agnostic operators that are robust to key skew."""
