"""svmframe: Spark jobs that prepare, profile and classify wide sparse labelled tables.

Every public function takes and returns DataFrames. The canonical sparse form is
``(id..., label DOUBLE, size INT, indices ARRAY<INT>, vals ARRAY<DOUBLE>)`` with 0-based,
strictly ascending indices; an absent index means 0.0.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
