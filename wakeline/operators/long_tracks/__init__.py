"""Exact distributed algorithms for tracks that are too long for a single task.

Splitting a track and processing the parts independently would change the result, so each algorithm works on blocks
of consecutive points and reconciles them in later Spark stages. All take *points*: rows of ``track``, ``point_no``
(zero-based and contiguous), ``x``, ``y`` and ``t``. Blocks are the same size as the slices of
:class:`wakeline.operators.sequences.Sequences`, so a table with one row per block has the same fixed size bound.
"""
