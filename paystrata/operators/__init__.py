"""Domain-agnostic DataFrame operators that return exact results regardless of data skew."""
