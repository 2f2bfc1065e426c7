"""CLI entry point for `python -m barflow` and `spark-submit barflow/__main__.py`."""

import sys

from barflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
