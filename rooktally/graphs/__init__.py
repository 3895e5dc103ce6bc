"""Graph algorithms over DataFrames of ``(source, target)`` edges.

In the iterative algorithms, each iteration is a join and an aggregation whose result is written to
shared scratch storage. This keeps query plans short, and losing an executor costs at most one
iteration.
"""
