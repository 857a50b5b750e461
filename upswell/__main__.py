"""CLI entry point for ``python -m upswell`` and ``spark-submit``."""

from upswell.cli import main

if __name__ == "__main__":
    main()
