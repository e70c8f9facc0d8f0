import sys

from dialweave.cli import main

sys.exit(main())
