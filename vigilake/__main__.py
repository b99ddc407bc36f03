"""Entry point for ``python -m vigilake``."""

import sys

from vigilake.cli import main

if __name__ == "__main__":
    sys.exit(main())
