"""CLI entry point for corpus jobs: ``python -m txnlab.llm JOB DATA_DIR``."""

from txnlab.cli import main
from txnlab.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
