"""The corpus queries on the command line: ``python -m tastelab.llm <query> ...``."""

from tastelab.cli import main
from tastelab.llm import queries

if __name__ == "__main__":
    main(jobs={name: getattr(queries, name) for name in queries.__all__})
