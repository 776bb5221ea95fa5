"""Command-line interface for corpus jobs: ``python -m playcurve.llm JOB DATA_DIR [options]``."""

from playcurve.cli import main
from playcurve.llm import queries

JOBS = (
    queries.quality_scores,
    queries.class_lm_scores,
    queries.near_duplicate_classes,
    queries.suffix_dedup,
    queries.document_fingerprints,
    queries.source_mix,
    queries.sequence_packing,
    queries.token_files,
    queries.chat_formatting,
    queries.nearest_neighbours,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
