"""Query name -> library function of (spark, data_dir), for the tests."""

from patronage.plans import runs
from patronage.plans.reference_sql import reference_sql
from patronage.streaming import runs as stream_runs


def query(name: str):
    for module in (runs, stream_runs):
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


REFERENCE = reference_sql()
