"""CLI entry point for ``python -m repeatbuyer`` and ``spark-submit``."""

import sys

from repeatbuyer.cli import main

if __name__ == "__main__":
    sys.exit(main())
