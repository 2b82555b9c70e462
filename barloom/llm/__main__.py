"""Command-line entry point for the corpus jobs: ``python -m barloom.llm <job> ...``."""

from barloom.catalog import get_public_functions
from barloom.cli import main
from barloom.llm import queries

if __name__ == "__main__":
    main(jobs=get_public_functions(queries))
