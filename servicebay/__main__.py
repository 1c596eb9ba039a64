"""Entry point for ``python -m servicebay`` and ``spark-submit``."""

import sys

from servicebay.cli import main

if __name__ == "__main__":
    sys.exit(main())
