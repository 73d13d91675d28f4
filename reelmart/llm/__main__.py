"""Command-line entry point for corpus jobs: ``python -m reelmart.llm JOB ...``."""

from reelmart.cli import build_parser, main
from reelmart.llm import queries

JOB_GROUPS = {
    "Classifiers": (
        queries.identify_languages,
        queries.score_toxicity,
        queries.score_quality,
    ),
    "Copies and versions": (
        queries.group_near_duplicates,
        queries.fingerprint_documents,
    ),
    "Scans": (
        queries.scan_licenses,
        queries.find_benchmark_overlap,
        queries.scan_secrets,
    ),
    "Mixes and archives": (queries.mix_sources, queries.audit_archive),
}
PARSER = build_parser(
    JOB_GROUPS, "reelmart.llm", "Run a job on a corpus of training documents."
)

if __name__ == "__main__":
    main(parser=PARSER)
