"""Entry point for ``python -m finstress`` and ``spark-submit``."""

import sys

from finstress.cli import main

if __name__ == "__main__":
    sys.exit(main())
