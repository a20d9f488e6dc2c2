"""Entry point for ``python -m fundtally`` and ``spark-submit``."""

import sys

from fundtally.cli import main

sys.exit(main())
