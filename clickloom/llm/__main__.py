"""Command-line entry point for the corpus reports: ``python -m clickloom.llm``."""

from clickloom.cli import main
from clickloom.llm import queries

REPORTS = (
    queries.packed_pieces,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.page_main_texts,
    queries.near_duplicate_components,
    queries.source_mix,
    queries.personal_data_spans,
    queries.document_shards,
    queries.nearest_embeddings,
    queries.repetition_verdicts,
)

if __name__ == "__main__":
    main(jobs={report.__name__: report for report in REPORTS})
