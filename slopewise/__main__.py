"""CLI entry point for ``python -m slopewise`` and ``spark-submit slopewise/__main__.py``."""

import sys

from slopewise.cli import main

if __name__ == "__main__":
    sys.exit(main())
