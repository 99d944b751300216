"""CLI entry point for ``python -m txnlab`` and ``spark-submit txnlab/__main__.py``."""

from txnlab.cli import main

if __name__ == "__main__":
    main()
