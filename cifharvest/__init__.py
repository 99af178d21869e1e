"""Incremental crystal-structure harvesting on Spark.

The package turns landed responses of a crystal-structure database service
(search pages, property chunks, structure files and pattern artifacts) plus an
append-only download ledger into the datasets, manifests and reports a harvest
needs.  Every operator is a ``DataFrame -> DataFrame`` function built from
native Spark expressions; only the sinks trigger writes.
"""

from cifharvest.sources.landed import Landed

__all__ = ["Landed"]
