"""CLI entry point for `python -m bidlake` and spark-submit."""

import sys

from bidlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
