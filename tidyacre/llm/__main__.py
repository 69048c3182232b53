"""CLI entry point for the corpus queries: `python -m tidyacre.llm --help`."""

from tidyacre.cli import main
from tidyacre.llm import queries

JOBS = (
    queries.page_archive,
    queries.url_verdicts,
    queries.document_languages,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.exact_copy_groups,
    queries.near_copy_groups,
    queries.embedding_neighbours,
    queries.source_mixture,
    queries.packed_pieces,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
