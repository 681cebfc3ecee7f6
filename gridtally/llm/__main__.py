"""Command-line entry point for the corpus jobs: ``python -m gridtally.llm JOB``."""

from gridtally.cli import main
from gridtally.llm import jobs

if __name__ == "__main__":
    main(plans=[jobs])
