"""`python -m loanrisk ...` runs the command line jobs."""

import sys

from loanrisk.cli import main

sys.exit(main())
