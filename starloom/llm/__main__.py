"""Command-line entry point for the corpus jobs: ``python -m starloom.llm JOB``."""

import sys

from starloom.cli import main
from starloom.llm import jobs

sys.exit(main(modules=[jobs]))
