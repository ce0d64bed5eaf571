"""Command-line entry point: ``python -m tallyard.llm <job> --help``."""

from tallyard.cli import run_job
from tallyard.llm.jobs import JOBS

if __name__ == "__main__":
    run_job("tallyard.llm", JOBS)
