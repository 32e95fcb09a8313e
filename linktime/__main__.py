"""CLI entry point for ``python -m linktime`` and ``spark-submit``."""

from linktime.cli import main

if __name__ == "__main__":
    main()
