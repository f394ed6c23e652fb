"""Entry point for ``python -m wakeline`` and ``spark-submit``."""

import sys

from wakeline.cli import main

if __name__ == "__main__":
    sys.exit(main())
