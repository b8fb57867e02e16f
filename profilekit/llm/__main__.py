"""CLI entry point for the corpus jobs: ``python -m profilekit.llm JOB DATA_DIR [options]``."""

from profilekit.cli import main
from profilekit.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
