"""``python -m storetide.llm``, and the script to hand to ``spark-submit``."""

from storetide.llm.cli import main

if __name__ == "__main__":
    main()
