"""Entry point for ``python -m loomstat`` and ``spark-submit``."""

from loomstat.cli import main

if __name__ == "__main__":
    main()
