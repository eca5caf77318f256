"""Nearest-neighbour joins that avoid materialising rejected candidate pairs.

The entry points are ``exact``, which selects the ``broadcast`` or ``partitioned`` strategy, and
``approximate``, which uses ``directory`` and ``calibration``. These select the candidate items for
each query; ``cells`` co-locates queries and candidates in tasks of bounded size, and ``block``
computes the distances within a task.

All modules use the same column names. Items have ``item`` (any sortable key, used to break ties)
and ``vector``; queries have ``query`` (a unique key) and ``vector``. Results have
``query, rank, item, distance``.
"""
