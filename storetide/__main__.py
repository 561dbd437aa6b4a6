"""Entry point for ``python -m storetide`` and ``spark-submit``."""

from storetide.cli import main

if __name__ == "__main__":
    main()
