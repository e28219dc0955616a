"""CLI entry point for corpus queries: ``python -m monthwise.llm JOB SOURCE``."""

import sys

from monthwise.cli import main
from monthwise.llm import queries

JOBS = (
    queries.repeated_passages,
    queries.personal_data,
    queries.toxicity_scores,
    queries.quality_report,
    queries.source_mixture,
    queries.benchmark_leaks,
    queries.packed_sequences,
    queries.near_duplicate_groups,
    queries.chat_perspectives,
    queries.warc_round_trip,
    queries.quality_scores,
    queries.token_alignments,
    queries.spelling_groups,
)

if __name__ == "__main__":
    sys.exit(main(jobs={job.__name__: job for job in JOBS}))
