"""Entry point for the corpus CLI. Run with ``python -m shelfline.llm`` or pass this script to ``spark-submit``."""

from shelfline.llm.cli import main

if __name__ == "__main__":
    main()
