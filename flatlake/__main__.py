"""CLI entry point. Run it with ``python -m flatlake`` or pass this script to ``spark-submit``."""

import sys

from flatlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
