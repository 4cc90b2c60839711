import sys

from envpulse.cli import main

sys.exit(main())
