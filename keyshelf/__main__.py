import sys

from keyshelf.cli import main

sys.exit(main())
