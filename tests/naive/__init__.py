"""Brute-force, pure-Python reference implementations of the library's logic, used as test oracles."""
