"""Entry point for ``python -m pitwall.llm`` and for ``spark-submit``."""

from pitwall.llm.cli import main

if __name__ == "__main__":
    main()
