"""Structured Streaming jobs built from the operators.

Every job reads its input with a declared schema, keeps a checkpoint, and does
its per-batch work in ``foreachBatch`` with writes that are safe to repeat, so
a restart resumes after the last committed batch and a re-run batch leaves the
stored tables unchanged.
"""
