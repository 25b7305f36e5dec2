"""Batch jobs that modify tables or write documents.

Each job reads its input tables from ``data_dir``, commits to the ledger in ``out_dir`` and
returns a DataFrame describing the outcome. Rerunning with the same ``out_dir`` resumes from
the committed state, so an interrupted job can simply be restarted.
Without ``out_dir``, the job does a dry run into a new directory under ``spark.checkpoint.dir``.
"""
