"""CLI entry point for ``python -m logwake`` and ``spark-submit``."""

from logwake.cli import main

if __name__ == "__main__":
    main()
