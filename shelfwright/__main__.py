import sys

from shelfwright.cli import main

sys.exit(main())
