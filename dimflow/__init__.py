"""dimflow: a Spark warehouse load for a book-sales star with a type 2 book dimension.

Plain functions from DataFrames to DataFrames: data-quality rules and gates, typed
cleaning of delivered text, the star join, a hash-based slowly changing dimension
of type 2 with repeatable loads and point-in-time reads, and an append-only run
audit. Table I/O lives in ``dimflow.sources``; jobs that compose the steps live in
``dimflow.plans`` and ``dimflow.streaming``.
"""

__version__ = "0.1.0"
