"""hotelpulse: hotel guest-review analytics on Spark, in batch and on streams.

Every report is a DataFrame-to-DataFrame transformation built from Spark's
built-in functions, so Catalyst plans it and it runs unchanged on a laptop or
a large cluster. Batch jobs read the review table; stream jobs read the review
topic and keep the same reports current.
"""

__all__ = ["tables", "workspace"]
