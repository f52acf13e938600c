"""Compound-by-assay activity matrices from screening result dumps, on Spark.

The package turns long tables of bioassay result records into activity
matrices of 1 (active), -1 (inactive) and 0 (inconclusive or missing), in the
two flavours users ask for:

* the *bulk* matrix keyed by compound id, where replicate records are merged
  by a reducer (maximum by default) and ``Probe`` counts as active, and
* the *consensus* matrix keyed by the identifier the user supplied (compound
  id, CAS number, InChIKey or SMILES), where disagreeing replicates become 0
  and ``Probe`` is not active.

Everything is expressed with DataFrame operations so that Catalyst plans the
work: ``functions`` holds column expressions, ``sources`` readers, parsers
and writers, ``operators`` the table-to-table steps, ``plans`` end-to-end
jobs over a folder of tables, and ``streaming`` incremental versions.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]


def _ship_by_value():
    """Let Python tasks run this package's helpers without installing it.

    Spark pickles Python functions for its workers; functions of modules the
    workers cannot import must travel by value.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
