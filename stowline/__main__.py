"""Entry point for ``python -m stowline`` and for spark-submit."""

import sys

from stowline.cli import main

if __name__ == "__main__":
    sys.exit(main())
