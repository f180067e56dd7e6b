"""Command-line interface for the corpus jobs: ``python -m lapsewatch.llm JOB --input FOLDER``."""

from lapsewatch.cli import main
from lapsewatch.llm import queries

JOBS = (
    queries.url_verdicts,
    queries.archived_pages,
    queries.document_languages,
    queries.document_quality,
    queries.near_duplicates,
    queries.unrepeated_lines,
    queries.unrepeated_passages,
    queries.benchmark_leaks,
    queries.source_mix,
    queries.stored_tokens,
)

if __name__ == "__main__":
    main(available={job.__name__: job for job in JOBS})
