"""Entry point for ``python -m qavault`` and ``spark-submit``."""

import sys

from qavault.cli import main

sys.exit(main())
