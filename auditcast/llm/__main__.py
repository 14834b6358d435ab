"""CLI for the corpus jobs: ``python -m auditcast.llm JOB DATA_DIR OUTPUT_DIR [NAME=VALUE ...]``."""

from auditcast.catalog import discover_jobs
from auditcast.cli import main
from auditcast.llm import jobs

if __name__ == "__main__":
    main(known=discover_jobs(jobs))
