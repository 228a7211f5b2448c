"""Incrementally update warehouse tables from streams.

Late rows must never be dropped, so there are no watermarks, and Spark's state store would have to
duplicate the entire table. The target table serves as the state instead: each micro-batch is
merged with the existing rows it affects and committed in a single atomic write.
"""
