"""Entry point for ``python -m shelflens`` and for ``spark-submit``."""

import sys

from shelflens.cli import main

if __name__ == "__main__":
    sys.exit(main())
