"""CLI entry point for ``python -m profilekit`` and ``spark-submit``."""

from profilekit.cli import main

if __name__ == "__main__":
    main()
