"""CLI entry point for both ``python -m dinemart`` and spark-submit."""

import sys

from dinemart.cli import main

if __name__ == "__main__":
    sys.exit(main())
