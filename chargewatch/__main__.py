"""``python -m chargewatch``: run a recharge job from the command line."""

import sys

from chargewatch.plans.cli import main

sys.exit(main())
