"""CLI entry point for ``python -m visitloom`` and ``spark-submit``."""

from visitloom.cli import main

if __name__ == "__main__":
    main()
