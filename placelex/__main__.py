"""Entry point for ``python -m placelex`` and ``spark-submit``."""

from placelex.cli import main

if __name__ == "__main__":
    main()
