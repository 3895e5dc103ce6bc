"""Entry point. Run with ``python -m rooktally``, or pass this file to ``spark-submit``."""

import sys

from rooktally.cli import main

if __name__ == "__main__":
    sys.exit(main())
