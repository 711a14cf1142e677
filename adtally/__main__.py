"""Entry point for ``python -m adtally`` and for ``spark-submit adtally/__main__.py``."""

import sys

from adtally.cli import main

if __name__ == "__main__":
    sys.exit(main())
