"""Entry point for ``python -m hearthmart`` and ``spark-submit``."""

from hearthmart.cli import main

if __name__ == "__main__":
    main()
