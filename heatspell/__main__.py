import sys

from heatspell.plans.cli import main

sys.exit(main())
