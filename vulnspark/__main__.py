"""Entry point for ``python -m vulnspark`` and ``spark-submit``."""

import sys

from vulnspark.cli import main

sys.exit(main())
