"""CLI entry point for ``python -m dealmart`` and ``spark-submit``."""

import sys

from dealmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
