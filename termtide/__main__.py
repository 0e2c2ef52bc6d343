"""Entry point for ``python -m termtide`` and ``spark-submit``."""

import sys

from termtide.cli import main

sys.exit(main())
