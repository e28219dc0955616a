"""Entry point for ``python -m monthwise`` and ``spark-submit``."""

import sys

from monthwise.cli import main

if __name__ == "__main__":
    sys.exit(main())
