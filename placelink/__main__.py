"""CLI entry point for ``python -m placelink`` and ``spark-submit``."""

import sys

from placelink.cli import main

sys.exit(main())
