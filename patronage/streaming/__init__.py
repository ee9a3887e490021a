"""Structured Streaming versions of the export ingest and running aggregates.

Every stream records its progress in a checkpoint folder, so stopping and
restarting at any point neither loses nor repeats input:

* the ingest appends typed rows through Spark's file sink, which commits
  each micro-batch exactly once;
* small running aggregates (counts per education level, the wine count and
  sum) keep their state in the state store and rewrite their complete result
  on every batch, an idempotent write;
* the segment lists keep mergeable per-batch partials, written under the
  batch id (a replayed batch overwrites itself), and are merged on read,
  because a row's segment depends on a mean that moves until the end.
"""
