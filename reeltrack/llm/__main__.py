"""Command-line entry point for the corpus queries: ``python -m reeltrack.llm COMMAND FOLDER [options]``."""

from reeltrack.cli import main
from reeltrack.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
