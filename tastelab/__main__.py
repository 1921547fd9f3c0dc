"""Entry point for ``python -m tastelab`` and for ``spark-submit``."""

from tastelab.cli import main

if __name__ == "__main__":
    main()
