"""Entry point for ``python -m sitetally``; this file can also be passed to ``spark-submit``."""

import sys

from sitetally.cli import main

if __name__ == "__main__":
    sys.exit(main())
