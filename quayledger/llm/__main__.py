"""CLI entry point: ``python -m quayledger.llm list`` and ``python -m quayledger.llm run QUERY DATA_DIR [NAME=VALUE]``."""

from quayledger.cli import main
from quayledger.llm import queries

REPORTS = (
    queries.token_stream,
    queries.license_findings,
    queries.simhash_groups,
    queries.benchmark_overlap,
    queries.spot_signature_classes,
    queries.source_mix,
    queries.toxicity_scores,
    queries.personal_data,
    queries.language_model_scores,
)

if __name__ == "__main__":
    main(queries={report.__name__: report for report in REPORTS})
