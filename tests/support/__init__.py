"""Test data builders and row-by-row reference implementations of the library's computations."""
