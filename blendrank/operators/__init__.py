"""Domain-agnostic DataFrame operators, parameterized by columns, keys and selectors."""
