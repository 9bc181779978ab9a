"""Graph algorithms over DataFrames of ``source`` and ``target`` ids.

Each runs to convergence, with no iteration limit. Every iteration is checkpointed to shared
storage, which truncates lineage and limits recomputation after an executor failure to part of
one iteration.
"""
