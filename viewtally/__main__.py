"""``python -m viewtally``: see :mod:`viewtally.cli`."""

import sys

from .cli import main

sys.exit(main())
