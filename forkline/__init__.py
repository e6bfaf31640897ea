"""forkline: Spark jobs for versioned catalogs of plugin forks.

A catalog lists plugins and, per plugin, the repositories (forks) that carry
it.  forkline builds dated snapshots of those catalogs from landed upstream
metadata, answers catalog and detail views over the newest snapshot, and
compares consecutive snapshots to produce ordered digests of new forks,
commits and releases, in batch or as Structured Streaming jobs.

Every operator takes and returns DataFrames, so they compose with
``DataFrame.transform`` and run unchanged on one machine or a cluster.
"""

__version__ = "0.1.0"
