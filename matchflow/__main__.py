import sys

from matchflow.cli import main

sys.exit(main())
