"""CLI entry point for ``python -m offerlab`` and ``spark-submit``."""

from offerlab.cli import main

if __name__ == "__main__":
    main()
