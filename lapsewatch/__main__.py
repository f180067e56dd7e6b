"""Entry point for ``python -m lapsewatch`` and ``spark-submit``."""

from lapsewatch.cli import main

if __name__ == "__main__":
    main()
