"""CLI entry point for ``python -m claimtrail`` and ``spark-submit``."""

from claimtrail.cli import main

if __name__ == "__main__":
    main()
