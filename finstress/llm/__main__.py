"""Entry point for ``python -m finstress.llm`` and ``spark-submit``."""

from finstress.llm.cli import main

if __name__ == "__main__":
    main()
