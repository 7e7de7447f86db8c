"""Entry point for ``python -m citeweave`` and for ``spark-submit``."""

from citeweave.cli import main

if __name__ == "__main__":
    main()
