"""Entry point for ``python -m upswell.llm`` and ``spark-submit``."""

from upswell.llm.cli import main

if __name__ == "__main__":
    main()
