"""Command-line entry point for the corpus jobs: ``python -m cardsieve.llm JOB DATA [options]``."""

from cardsieve.cli import main
from cardsieve.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
