"""Entry point for ``spark-submit``. Takes the same arguments as ``python -m dialweave``."""

import sys

from dialweave.cli import main

if __name__ == "__main__":
    sys.exit(main())
