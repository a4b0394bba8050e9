"""CLI entry point for ``python -m rigline`` and ``spark-submit``."""

from rigline.cli import main

if __name__ == "__main__":
    main()
