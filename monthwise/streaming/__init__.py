"""Structured Streaming jobs over newly landed files.

Each job processes the files landed since its last run and returns its output table. To resume, pass
the same ``warehouse_dir``, which also stores the checkpoints. No job uses a watermark, because
revisions can arrive arbitrarily late. Results depend on delivery IDs, never on arrival order or
micro-batch boundaries, and replaying a batch after a restart is idempotent.
"""
