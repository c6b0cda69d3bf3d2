"""CLI entry point for ``python -m starmart`` and ``spark-submit``."""

import sys

from starmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
