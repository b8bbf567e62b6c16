"""Entry point for ``python -m apportion`` and ``spark-submit``."""

import sys

from apportion.cli import main

sys.exit(main())
