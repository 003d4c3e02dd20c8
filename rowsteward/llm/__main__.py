"""The command line for the corpus operators: ``python -m rowsteward.llm JOB FOLDER``."""

from rowsteward.cli import main
from rowsteward.llm import queries

JOBS = {
    job.__name__: job
    for job in (
        queries.toxicity_scores,
        queries.quality_verdicts,
        queries.language_predictions,
        queries.duplicate_components,
        queries.document_fingerprints,
        queries.language_model_scores,
        queries.url_verdicts,
        queries.formatted_conversations,
        queries.byte_bpe_round_trip,
        queries.packed_pieces,
    )
}

if __name__ == "__main__":
    main(jobs=JOBS)
