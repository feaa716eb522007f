"""``python -m tillroll``: see ``tillroll.plans.cli``."""

import sys

from tillroll.plans.cli import main

sys.exit(main())
