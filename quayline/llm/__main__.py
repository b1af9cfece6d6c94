"""Command-line entry point for the corpus jobs."""

import sys

from quayline.catalog import discover_jobs
from quayline.cli import main
from quayline.llm import jobs

if __name__ == "__main__":
    sys.exit(main(offered=discover_jobs(jobs)))
