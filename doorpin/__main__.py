"""Entry point for ``python -m doorpin`` and ``spark-submit``."""

import sys

from doorpin.cli import main

if __name__ == "__main__":
    sys.exit(main())
