"""CLI for the corpus jobs: ``python -m clickloom.llm <job> --source <folder>``."""

from clickloom.cli import main
from clickloom.llm import queries

JOBS = (
    queries.archive_conversion,
    queries.benchmark_leaks,
    queries.language_predictions,
    queries.license_scan,
    queries.near_duplicate_groups,
    queries.quality_verdicts,
    queries.repeat_removal,
    queries.source_mix,
    queries.toxicity_scores,
    queries.training_shards,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
